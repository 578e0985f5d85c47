SELECT collector, enterprise, status, error, ts AS last_ts, event_id AS last_event_id
FROM judged_outcomes WHERE enterprise != ''
QUALIFY row_number() OVER (PARTITION BY collector, enterprise ORDER BY ts DESC, event_id DESC) = 1
