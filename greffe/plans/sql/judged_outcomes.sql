-- Each distinct outcome with the status it leads to.
SELECT DISTINCT *, regexp_replace(enterprise_number, '[^0-9]', '', 'g') AS enterprise,
    CASE WHEN status_code < 400 AND n_items > 0 THEN 'done' WHEN status_code <= 400 THEN 'no_data'
         WHEN status_code = 429 THEN 'pending' ELSE 'error' END AS status,
    CASE WHEN status = 'error' THEN message END AS error
FROM fetch_outcome
