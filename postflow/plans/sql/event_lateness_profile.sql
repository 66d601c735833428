SELECT src_partition, date_trunc('month', ingested_at)::DATE AS month_start, count(*) AS n_events,
       count(*) FILTER (late_by > INTERVAL 0 SECONDS) AS n_late,
       count(*) FILTER (late_by > INTERVAL 10 MINUTES) AS n_over_10_minutes,
       count(*) FILTER (late_by > INTERVAL 1 HOUR) AS n_over_1_hour,
       count(*) FILTER (late_by > INTERVAL 1 DAY) AS n_over_1_day,
       floor(epoch(max(late_by)))::BIGINT AS max_late_seconds
FROM (
    SELECT *, max(ingested_at) OVER in_order - ingested_at AS late_by
    FROM raw_events
    WINDOW in_order AS (PARTITION BY src_partition ORDER BY src_offset)
)
GROUP BY ALL
