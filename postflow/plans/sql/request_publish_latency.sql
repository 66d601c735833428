WITH delays AS (
    SELECT q.received_at, epoch_us(min(r.ingested_at)) - epoch_us(q.received_at) AS micros
    FROM requests q
    LEFT JOIN records r
        ON r.unique_id = q.unique_id
       AND r.ingested_at BETWEEN q.received_at AND q.received_at + INTERVAL 5 MINUTES
    WHERE q.valid
    GROUP BY q.request_id, q.received_at
)
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_accepted,
       count(micros) AS n_published,
       count(*) FILTER (micros <= 1000000) AS n_within_1_second,
       count(*) FILTER (micros <= 60000000) AS n_within_1_minute,
       avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM delays
GROUP BY window_start
