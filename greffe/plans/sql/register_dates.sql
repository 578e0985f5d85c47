-- Each start date text that is a real day-month-year date.
SELECT text, try_strptime(text, '%d-%m-%Y')::DATE AS day
FROM (SELECT start_date AS text FROM enterprise UNION SELECT start_date FROM establishment)
WHERE regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND year(day) > 0
