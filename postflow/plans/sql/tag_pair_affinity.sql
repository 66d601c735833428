WITH uses AS (SELECT unique_id, tag, count(*) OVER (PARTITION BY tag) AS n FROM post_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT unique_id) FROM uses) / (a.n * b.n) AS lift
FROM uses a
JOIN uses b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 5
