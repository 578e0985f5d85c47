SELECT enterprise, name, exercices, directors
FROM (SELECT DISTINCT enterprise, coalesce(name, '') AS name FROM company_year_panel)
JOIN exercices_nest USING (enterprise)
JOIN directors_update USING (enterprise)
