WITH child AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, cells) > 1 AS repeated,
        entity_number NOT IN (SELECT enterprise_number FROM enterprise
            UNION SELECT establishment_number FROM establishment)
            AS orphan
    FROM (
        SELECT 'denomination' AS table_name, entity_number, [*COLUMNS(* EXCLUDE (src_pos))] AS cells FROM denomination
        UNION ALL SELECT 'address', entity_number, [*COLUMNS(* EXCLUDE (src_pos))] FROM address
        UNION ALL SELECT 'activity', entity_number, [*COLUMNS(* EXCLUDE (src_pos))] FROM activity
        UNION ALL SELECT 'contact', entity_number, [*COLUMNS(* EXCLUDE (src_pos))] FROM contact
    )
), tested AS (
    SELECT table_name, 'orphan' AS check_name, orphan AS failed FROM child
    UNION ALL SELECT table_name, 'repeated', repeated FROM child
    UNION ALL SELECT 'activity', 'unknown_nace', nace_code IS NOT NULL AND nace_label IS NULL FROM activity_labels
    UNION ALL SELECT 'establishment', 'orphan', enterprise_number NOT IN (SELECT enterprise_number FROM enterprise)
        FROM establishment
    UNION ALL SELECT 'establishment', 'bad_date', start_date IS NOT NULL AND day IS NULL
        FROM establishment LEFT JOIN register_dates ON text = start_date
    UNION ALL SELECT 'enterprise', 'bad_date', start_date IS NOT NULL AND day IS NULL
        FROM enterprise LEFT JOIN register_dates ON text = start_date
    UNION ALL SELECT 'enterprise', 'unknown_status', status IS NOT NULL AND status_label IS NULL FROM entity_labels
    UNION ALL SELECT 'enterprise', 'unknown_form', juridical_form IS NOT NULL AND juridical_form_label IS NULL
        FROM entity_labels
    UNION ALL SELECT 'enterprise', 'no_official_name', len(denominations) = 0 FROM silver_build
    UNION ALL SELECT 'enterprise', 'no_seat', len(addresses) = 0 FROM silver_build
), checks AS (
    SELECT table_name, unnest(names) AS check_name
    FROM (VALUES
        ('denomination', ['orphan', 'repeated']), ('address', ['orphan', 'repeated']),
        ('activity', ['orphan', 'repeated', 'unknown_nace']), ('contact', ['orphan', 'repeated']),
        ('establishment', ['orphan', 'bad_date']),
        ('enterprise', ['bad_date', 'unknown_status', 'unknown_form', 'no_official_name', 'no_seat'])
    ) AS listed(table_name, names)
)
SELECT table_name, check_name, count(failed) AS n_rows, count(*) FILTER (failed) AS n_failed
FROM checks LEFT JOIN tested USING (table_name, check_name)
GROUP BY table_name, check_name
