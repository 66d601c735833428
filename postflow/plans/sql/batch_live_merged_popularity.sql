WITH merged AS (
    SELECT * FROM (SELECT * FROM archived_posts UNION ALL SELECT * FROM live_posts)
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY event_order DESC, origin = 'archive' DESC
    ) = 1
)
SELECT date_trunc('year', ingested_at)::DATE AS period_start, category,
       count(*) FILTER (NOT is_merged) AS n_batch_posts, count(*) FILTER (is_merged) AS n_posts
FROM (SELECT *, false AS is_merged FROM archived_posts UNION ALL SELECT *, true FROM merged)
GROUP BY ALL
