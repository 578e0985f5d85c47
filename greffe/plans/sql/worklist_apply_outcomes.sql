SELECT w.collector, w.enterprise_number, coalesce(o.status, w.status) AS status, error,
    count(event_id) OVER (PARTITION BY w.collector, w.enterprise_number) AS n_attempts, ts AS last_ts
FROM worklist_rebuild w
LEFT JOIN judged_outcomes o ON o.collector = w.collector
    AND o.enterprise = regexp_replace(w.enterprise_number, '[^0-9]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY w.collector, w.enterprise_number ORDER BY ts DESC, event_id DESC) = 1
