WITH paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY collector, enterprise ORDER BY ts, event_id)
        + INTERVAL 30 MINUTE AS after_pause
    FROM judged_outcomes WHERE enterprise != ''
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY collector, enterprise ORDER BY ts, event_id) AS burst
    FROM paused
)
SELECT collector, enterprise, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_attempts,
    count(*) FILTER (status_code = 429) AS n_throttled, last(status ORDER BY ts, event_id) AS status
FROM numbered GROUP BY collector, enterprise, burst
