SELECT date_trunc('hour', ingested_at) AS window_start, src_partition, count(*) AS n_records,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
       max(octet_length(payload))::INTEGER AS max_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS record_share
FROM messages
WHERE origin = 'topic'
GROUP BY window_start, src_partition
