SELECT enterprise, metric, position, label, fiscal_year,
    translate(regexp_replace(
        if(cents < 0, '-', '') || format('{:,}', trunc(abs(cents))::HUGEINT) || right(cents::VARCHAR, 3),
        '\.00$|0$', ''), ',.', chr(8239) || ',') AS text
FROM (SELECT *, value::VARCHAR::DECIMAL(38, 2) AS cents FROM labelled_measures)
