WITH deeds AS (
    SELECT enterprise, document_id, try_cast(deed_date AS DATE) AS day
    FROM statute_done_filter
    WHERE document_id IS NOT NULL AND regexp_full_match(deed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(day) > 0
    QUALIFY row_number() OVER (PARTITION BY enterprise, document_id ORDER BY position) = 1
)
SELECT deeds.enterprise, document_id, day AS deed_date, b.fiscal_year AS year_before, a.fiscal_year AS year_after,
    b.fonds_propres::DOUBLE AS equity_before, a.fonds_propres::DOUBLE AS equity_after,
    (a.fonds_propres - b.fonds_propres)::DOUBLE AS equity_change
FROM deeds
ASOF LEFT JOIN ledger_years b ON b.enterprise = deeds.enterprise AND year(day) > b.fiscal_year
ASOF LEFT JOIN ledger_years a ON a.enterprise = deeds.enterprise AND year(day) <= a.fiscal_year
