SELECT collector, enterprise_number, if(claimed, 'running', status) AS status, if(claimed, turn, NULL)::INT AS batch
FROM (
    SELECT *, (row_number() OVER (PARTITION BY collector, status ORDER BY enterprise_number) + 9) // 10 AS turn,
        status = 'pending' AND turn <= 2 AS claimed
    FROM worklist_apply_outcomes
)
