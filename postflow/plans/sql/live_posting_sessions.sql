WITH marked AS (
    SELECT *, coalesce(ingested_at - lag(ingested_at) OVER in_order > INTERVAL 30 MINUTES, true)
               AS opens
    FROM live_events
    WHERE poster_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY poster_name ORDER BY event_order)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY poster_name ORDER BY event_order) AS number
    FROM marked
)
SELECT poster_name, min(ingested_at) AS session_start, max(ingested_at) AS session_end,
       count(*) AS n_events, count(DISTINCT unique_id) AS n_posts
FROM numbered
GROUP BY poster_name, number
