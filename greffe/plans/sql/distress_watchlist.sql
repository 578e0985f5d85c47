WITH runs AS (
    SELECT enterprise, max(fiscal_year) AS fiscal_year, count(*) AS years, sum(resultat_net) AS loss
    FROM (SELECT *, fiscal_year - row_number() OVER (PARTITION BY enterprise ORDER BY fiscal_year) AS run
          FROM ledger_years WHERE resultat_net < 0)
    GROUP BY enterprise, run
)
SELECT enterprise, name, fiscal_year, fonds_propres, fonds_propres < 0 AS negative_equity,
    coalesce(years, 0)::INT AS loss_streak, coalesce(loss, 0)::DOUBLE AS streak_loss
FROM company_year_panel
SEMI JOIN latest_exercice USING (enterprise, fiscal_year)
LEFT JOIN runs USING (enterprise, fiscal_year)
WHERE status = 'AC' AND (negative_equity OR loss_streak >= 2)
