SELECT enterprise, capture_id, directors
FROM (SELECT DISTINCT enterprise FROM gold_financials)
LEFT JOIN latest_pages USING (enterprise)
LEFT JOIN page_boards USING (enterprise, capture_id)
