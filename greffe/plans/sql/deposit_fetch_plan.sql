SELECT enterprise, rank, deposit_id, fiscal_year, reference,
    format('pdfs/{}/{}_{}.pdf', listed_number, fiscal_year, reference) AS pdf_path,
    CASE WHEN NOT migration THEN format('csv/{}/{}_{}.csv', listed_number, fiscal_year, reference) END AS csv_path
FROM recent_deposits WHERE fiscal_year >= 2021 AND listed_number IS NOT NULL AND reference IS NOT NULL
