-- Pages of 200 entries; each list is sliced at its offset among the enterprise's entries.
SELECT enterprise_number, status, type_of_enterprise, juridical_form, start_date, skipped // 200 + 1 AS page,
    list_filter(denominations, lambda x, i: i - skipped BETWEEN 1 AND 200) AS denominations,
    list_filter(addresses, lambda x, i: n1 + i - skipped BETWEEN 1 AND 200) AS addresses,
    list_filter(activities, lambda x, i: n2 + i - skipped BETWEEN 1 AND 200) AS activities,
    list_filter(contacts, lambda x, i: n3 + i - skipped BETWEEN 1 AND 200) AS contacts,
    list_filter(establishments, lambda x, i: n4 + i - skipped BETWEEN 1 AND 200) AS establishments
FROM (
    SELECT *, len(denominations) AS n1, n1 + len(addresses) AS n2, n2 + len(activities) AS n3,
        n3 + len(contacts) AS n4, unnest(range(0, greatest(n4 + len(establishments), 1), 200)) AS skipped
    FROM entity_nest
)
