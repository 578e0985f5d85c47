SELECT enterprise, period_end_date, count(*) AS n_deposits, min(deposit_date) AS first_deposit_date,
    last_day(period_end_date + INTERVAL 7 MONTH) AS due_date,
        greatest(first_deposit_date - due_date, 0)::INT AS days_late
FROM known_deposits WHERE period_end_date IS NOT NULL AND deposit_date IS NOT NULL
GROUP BY enterprise, period_end_date
