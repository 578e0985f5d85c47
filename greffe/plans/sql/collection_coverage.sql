SELECT coalesce(zone, 'all') AS zone, count(*) AS n_cohort, count(*) FILTER (listed) AS n_listed,
    count(*) FILTER (planned) AS n_planned, count(*) FILTER (downloaded) AS n_downloaded,
    count(*) FILTER (in_gold) AS n_in_gold, count(*) FILTER (with_directors) AS n_with_directors,
    count(*) FILTER (with_statutes) AS n_with_statutes
FROM (
    SELECT zone,
        number IN (SELECT enterprise FROM deposit_listing_parse) AS listed,
        number IN (SELECT enterprise FROM deposit_fetch_plan) AS planned,
        number IN (SELECT enterprise FROM ledger_path_keys) AS downloaded,
        number IN (SELECT enterprise FROM gold_financials) AS in_gold,
        number IN (SELECT enterprise FROM directors_update WHERE len(directors) > 0) AS with_directors,
        number IN (SELECT enterprise FROM statute_manifest WHERE local_pdf IS NOT NULL) AS with_statutes
    FROM (SELECT zone, replace(enterprise_number, '.', '') AS number FROM company_traits WHERE in_cohort)
)
GROUP BY ROLLUP (zone)
