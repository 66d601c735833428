WITH main AS (
    SELECT poster_name, category AS main_category
    FROM archived_events
    WHERE category IS NOT NULL
    GROUP BY poster_name, category
    QUALIFY row_number() OVER (
        PARTITION BY poster_name ORDER BY count(DISTINCT unique_id) DESC, category
    ) = 1
)
SELECT poster_name, count(*) AS n_events, count(DISTINCT unique_id) AS n_posts,
       count(DISTINCT ingested_at::DATE) AS n_active_days,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       arg_max(follower_count, event_order) AS followers, main_category
FROM archived_events
LEFT JOIN main USING (poster_name)
WHERE poster_name IS NOT NULL
GROUP BY poster_name, main_category
