SELECT l.poster_name, count(*) AS n_events, max(ingested_at) AS last_seen,
       h.poster_name IS NULL AS is_new, arg_max(follower_count, event_order) AS followers,
       archived_followers, followers - archived_followers AS gain
FROM live_events l
LEFT JOIN (
    SELECT poster_name, arg_max(follower_count, event_order) AS archived_followers
    FROM archived_events
    GROUP BY poster_name
) h ON h.poster_name = l.poster_name
WHERE l.poster_name IS NOT NULL
GROUP BY l.poster_name, h.poster_name, archived_followers
