SELECT date_trunc('hour', ingested_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       poster_name, count(*) AS n_events, max(follower_count) AS max_followers
FROM live_events
WHERE poster_name IS NOT NULL
GROUP BY ALL
