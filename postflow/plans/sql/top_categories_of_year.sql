SELECT date_trunc('year', ingested_at)::DATE AS period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, category))::INTEGER
           AS rank,
       category, count(*) AS n_posts
FROM archived_posts
WHERE category IS NOT NULL
GROUP BY period_start, category
QUALIFY rank <= 3
