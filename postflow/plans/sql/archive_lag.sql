SELECT src_partition, archived_offset, max(src_offset) AS topic_offset,
       count(src_offset) FILTER (pending) AS n_pending,
       coalesce(sum(octet_length(payload)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(ingested_at) FILTER (pending) AS oldest_pending_at
FROM (
    SELECT *, coalesce(src_offset > archived_offset, true) AS pending
    FROM (SELECT * FROM messages WHERE origin = 'topic')
    FULL JOIN (SELECT src_partition, max(src_offset) AS archived_offset FROM raw_rows GROUP BY ALL)
        USING (src_partition)
)
GROUP BY src_partition, archived_offset
