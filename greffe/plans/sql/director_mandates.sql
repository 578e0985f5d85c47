SELECT person, count(*) AS n_enterprises, sum(n_roles)::BIGINT AS n_mandates,
    count(*) FILTER (status = 'AC') AS n_active
FROM board_seats GROUP BY person
