SELECT *, lag(month_start) OVER in_order AS previous_month,
       followers - lag(followers) OVER in_order AS gain,
       gain / nullif(lag(followers) OVER in_order, 0) AS growth_rate
FROM (
    SELECT poster_name, date_trunc('month', ingested_at)::DATE AS month_start,
           arg_max(follower_count, event_order) AS followers
    FROM archived_events
    WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY poster_name ORDER BY month_start)
