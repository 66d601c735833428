SELECT date_trunc('year', ingested_at)::DATE AS period_start, category, count(*) AS n_posts
FROM live_posts
GROUP BY ALL
