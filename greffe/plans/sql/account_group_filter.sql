SELECT *,
    CASE WHEN code IN ('10', '11', '12', '13', '14', '15') THEN 'fonds_propres'
         WHEN code IN ('54', '55') THEN 'tresorerie'
         WHEN code IN ('17', '43') THEN 'dettes_financieres' END AS account_group
FROM ledger WHERE account_group IS NOT NULL
