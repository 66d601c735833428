SELECT category,
       (row_number() OVER (
           PARTITION BY category ORDER BY max(follower_count) DESC, count(*) DESC, poster_name
       ))::INTEGER AS rank,
       poster_name, max(follower_count) AS max_followers, count(*) AS n_events
FROM archived_events
WHERE category IS NOT NULL AND poster_name IS NOT NULL
GROUP BY category, poster_name
QUALIFY rank <= 10
