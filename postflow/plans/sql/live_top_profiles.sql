SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY max(follower_count) DESC, count(*) DESC, poster_name
       ))::INTEGER AS rank,
       poster_name, count(*) AS n_events, max(follower_count) AS max_followers
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, ingested_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM live_events
    WHERE poster_name IS NOT NULL
)
GROUP BY window_start, poster_name
QUALIFY rank <= 5
