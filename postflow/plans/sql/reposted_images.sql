SELECT image_src, count(DISTINCT unique_id) AS n_posts, count(DISTINCT poster_name) AS n_profiles,
       count(DISTINCT category) AS n_categories,
       first(unique_id ORDER BY event_order) AS first_unique_id,
       first(poster_name ORDER BY event_order) AS first_poster,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM archived_events
WHERE image_src != ''
GROUP BY image_src
HAVING n_posts >= 2
