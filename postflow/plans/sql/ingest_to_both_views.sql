SELECT category, count(*) AS n_live_events, count(*) FILTER (is_latest) AS n_batch_posts,
       max(follower_count) AS live_max_followers,
       max(follower_count) FILTER (is_latest) AS batch_max_followers
FROM (
    SELECT *, row_number() OVER newest_first = 1 AS is_latest
    FROM cleaned
    WHERE origin = 'gateway' AND valid
    WINDOW newest_first AS (PARTITION BY unique_id ORDER BY received_at DESC, request_id DESC)
)
GROUP BY category
