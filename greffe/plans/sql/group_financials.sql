WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY holder) AS n_members
    FROM (SELECT DISTINCT holder, unnest([holder, enterprise]) AS enterprise FROM control_chains WHERE is_top)
)
SELECT holder, fiscal_year, n_members, count(*) AS n_reporting, sum(chiffre_affaires)::DOUBLE AS chiffre_affaires,
    sum(resultat_net)::DOUBLE AS resultat_net, sum(dettes_financieres)::DOUBLE AS dettes_financieres
FROM members JOIN ledger_years USING (enterprise)
GROUP BY holder, fiscal_year, n_members
