SELECT division, year(start_date)::INT AS start_year, count(*) AS n_started,
    count(*) FILTER (status = 'AC') AS n_active, 100 * n_active / n_started AS active_pct,
    sum(n_started) OVER (PARTITION BY division ORDER BY start_year)::BIGINT AS n_started_to_date
FROM company_traits WHERE start_date IS NOT NULL
GROUP BY division, start_year
