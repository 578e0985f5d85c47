SELECT pair.a AS enterprise_a, pair.b AS enterprise_b, pair.n_shared,
    pair.n_shared / (one.n_shared + other.n_shared - pair.n_shared) AS overlap
FROM board_links pair
JOIN board_links one ON one.a = pair.a AND one.b = pair.a
JOIN board_links other ON other.a = pair.b AND other.b = pair.b
WHERE pair.a < pair.b AND pair.n_shared >= 2
