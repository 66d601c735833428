WITH dated AS (
    SELECT category, date_trunc('month', ingested_at)::DATE AS month_start, unique_id
    FROM archived_posts
    WHERE category IS NOT NULL
),
grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                   FROM dated))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM dated)
),
counts AS (
    SELECT category, month_start, count(unique_id) AS n_posts
    FROM grid LEFT JOIN dated USING (category, month_start)
    GROUP BY ALL
)
SELECT *,
       n_posts / nullif(sum(n_posts) OVER (PARTITION BY month_start), 0) AS post_share,
       n_posts - lag(n_posts) OVER (PARTITION BY category ORDER BY month_start) AS post_change,
       (sum(n_posts) OVER (PARTITION BY category, year(month_start) ORDER BY month_start))::BIGINT
           AS year_to_date
FROM counts
