SELECT enterprise, fiscal_year, reference,
    (last_amount['20/58'] - last_amount['10/49'])::DOUBLE AS balance_gap,
    (last_amount['20/58'] - list_sum([last_amount['21/28'], last_amount['29/58']]))::DOUBLE AS asset_gap,
    (last_amount['10/15'] - list_sum([last_amount[part::VARCHAR] FOR part IN range(10, 16)]))::DOUBLE AS equity_gap,
    CASE WHEN abs(balance_gap) > 1 OR abs(asset_gap) > 1 OR abs(equity_gap) > 1 THEN 'failed'
         WHEN coalesce(balance_gap, asset_gap, equity_gap) IS NULL THEN 'unchecked' ELSE 'passed' END AS verdict
FROM ledger_filings
