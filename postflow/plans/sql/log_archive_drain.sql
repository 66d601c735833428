SELECT ingested_at, src_partition, src_offset, ingested_at::DATE AS ingest_date,
       octet_length(payload)::INTEGER AS payload_bytes, sha256(payload) AS payload_sha256, unique_id,
       CASE WHEN malformed THEN 'malformed' WHEN unique_id IS NULL THEN 'no_id' ELSE 'usable' END
           AS status
FROM records
