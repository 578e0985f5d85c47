WITH sightings AS (
    SELECT response_id, position, fetched_at AS seen_at,
        format('pdfs/{}/{}_{}.pdf', listed_number, fiscal_year, reference) AS pdf_path
    FROM deposit_listing_parse WHERE fiscal_year >= 2021 AND listed_number IS NOT NULL AND reference IS NOT NULL
)
SELECT response_id, position, pdf_path, download_id,
    (epoch_us(fetched_at) - epoch_us(seen_at)) // 1000000 AS wait_seconds
FROM sightings LEFT JOIN download ON kind = 'filing_pdf' AND status_code < 400 AND target_path = pdf_path
    AND fetched_at BETWEEN seen_at AND seen_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY response_id, position ORDER BY fetched_at, download_id) = 1
