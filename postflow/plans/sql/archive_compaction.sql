SELECT *, count(*) OVER post AS n_events, min(ingested_at) OVER post AS first_ingested_at
FROM raw_events
WINDOW post AS (PARTITION BY unique_id)
QUALIFY row_number() OVER (post ORDER BY ingested_at DESC, src_partition DESC, src_offset DESC) = 1
