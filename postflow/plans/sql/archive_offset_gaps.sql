WITH gaps AS (
    SELECT src_partition, lag(src_offset) OVER in_order + 1 AS first_missing,
           src_offset - 1 AS last_missing, src_offset - first_missing AS n_missing,
           lag(ingested_at) OVER in_order AS before_at, ingested_at AS after_at
    FROM raw_events
    WINDOW in_order AS (PARTITION BY src_partition ORDER BY src_offset)
    QUALIFY n_missing > 0
)
SELECT *, (SELECT count(*)
           FROM post_log l
           WHERE l.src_partition = g.src_partition
             AND l.src_offset BETWEEN g.first_missing AND g.last_missing) AS n_recoverable
FROM gaps g
