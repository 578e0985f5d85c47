WITH elements AS (
    SELECT *, unnest(listing -> '$.content[*]') AS deposit,
        generate_subscripts(listing -> '$.content[*]', 1)::INT AS position
    FROM json_responses WHERE service = 'deposits' AND status_code < 400
)
SELECT response_id, position, enterprise, fetched_at, deposit ->> 'id' AS deposit_id,
    deposit ->> 'enterpriseNumber' AS listed_number, deposit ->> 'reference' AS reference,
    try_cast(deposit ->> 'periodEndDateYear' AS INT) AS fiscal_year,
    try_strptime(deposit ->> 'periodEndDate', '%Y-%m-%d')::DATE AS period_end_date,
    try_strptime(deposit ->> 'depositDate', '%Y-%m-%d')::DATE AS deposit_date,
    ((deposit ->> 'migration') = 'true') IS TRUE AS migration,
    try_cast(listing ->> 'totalElements' AS INT) AS total_elements,
    try_cast(listing ->> 'totalPages' AS INT) AS total_pages
FROM elements
