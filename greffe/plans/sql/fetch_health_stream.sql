SELECT collector, date_trunc('hour', ts) AS hour_start, count(*) AS n_attempts,
    count(*) FILTER (status = 'done') AS n_done, count(*) FILTER (status = 'no_data') AS n_no_data,
    count(*) FILTER (status_code = 429) AS n_throttled, count(*) FILTER (status = 'error') AS n_error,
    n_throttled > n_attempts / 2 AS throttled
FROM judged_outcomes GROUP BY collector, hour_start
