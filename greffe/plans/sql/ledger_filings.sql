-- Per filing of the ledger: the sums of two codes, and the amount on the last line of each trimmed code.
SELECT enterprise, fiscal_year, reference,
    coalesce(sum(amount) FILTER (code = '70'), 0) AS revenue,
    coalesce(sum(amount) FILTER (code = '9904'), 0) AS result,
    map_from_entries(list((trimmed, amount)) FILTER (is_last)) AS last_amount,
    map_from_entries(list((trimmed, amount)) FILTER (is_last AND line_no != 1)) AS after_first
FROM (
    SELECT *, coalesce(trim(code, ' '), '') AS trimmed,
        line_no = max(line_no) OVER (PARTITION BY enterprise, fiscal_year, reference, trimmed) AS is_last
    FROM all_ledger_lines WHERE origin = 'ledger'
)
GROUP BY enterprise, fiscal_year, reference
