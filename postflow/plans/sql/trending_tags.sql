WITH counts AS (
    SELECT date_trunc('month', ingested_at)::DATE AS month_start, tag, count(*) AS n_posts
    FROM post_tags
    GROUP BY ALL
),
gains AS (
    SELECT c.*, coalesce(p.n_posts, 0) AS n_previous, c.n_posts - n_previous AS gain
    FROM counts c
    LEFT JOIN counts p ON p.tag = c.tag AND p.month_start = c.month_start - INTERVAL 1 MONTH
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY gain DESC, tag))::INTEGER AS rank,
       tag, n_posts, n_previous, gain
FROM gains
WHERE gain > 0 AND month_start > (SELECT min(ingested_at) FROM archived_posts)
QUALIFY rank <= 10
