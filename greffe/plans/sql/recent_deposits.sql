SELECT enterprise,
    row_number() OVER (PARTITION BY enterprise
        ORDER BY period_end_date DESC NULLS LAST, deposit_date DESC NULLS LAST, deposit_id DESC)::INT AS rank,
    deposit_id, listed_number, reference, fiscal_year, period_end_date, deposit_date, migration
FROM known_deposits
QUALIFY rank <= 10
