SELECT fiscal_year, coalesce(p.division, 'all') AS division, coalesce(p.zone, 'all') AS zone,
    count(*) AS n_companies, count(*) FILTER (y.resultat_net < 0) AS n_loss_making,
    sum(y.chiffre_affaires)::DOUBLE AS chiffre_affaires, sum(y.resultat_net)::DOUBLE AS resultat_net,
    sum(y.fonds_propres)::DOUBLE AS fonds_propres,
    100 * (sum(y.resultat_net) FILTER (y.chiffre_affaires > 0))::DOUBLE
        / sum(y.chiffre_affaires) FILTER (y.chiffre_affaires > 0) AS marge_nette
FROM ledger_years y JOIN company_year_panel p USING (enterprise, fiscal_year)
GROUP BY fiscal_year, CUBE (p.division, p.zone)
