SELECT * FROM (
    SELECT enterprise, 'statute_pdf' AS kind, path FROM statute_done_filter
    UNION SELECT enterprise, 'filing_pdf', pdf_path FROM deposit_fetch_plan
    UNION SELECT enterprise, 'filing_csv', csv_path FROM deposit_fetch_plan
) WHERE path IS NOT NULL
