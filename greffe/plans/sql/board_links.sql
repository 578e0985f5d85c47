-- Every ordered pair of enterprises that share a person, an enterprise with itself included.
SELECT a.enterprise AS a, b.enterprise AS b, count(*) AS n_shared
FROM board_seats a JOIN board_seats b USING (person) GROUP BY ALL
