WITH compared AS (
    SELECT ingested_at, copies,
           (category, index, unique_id, title, description, poster_name, follower_count, tag_list,
            is_image_or_video, image_src, downloaded, save_location) AS content,
           row_number() OVER in_order = 1 AS is_first,
           content IS DISTINCT FROM lag(content) OVER in_order AS differs
    FROM (SELECT *, count(*) AS copies FROM raw_rows GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY unique_id ORDER BY ingested_at, src_partition, src_offset)
)
SELECT ingested_at::DATE AS ingest_date, sum(copies)::BIGINT AS n_rows,
       sum(copies - 1)::BIGINT AS n_stored_again, count(*) FILTER (is_first) AS n_first,
       count(*) FILTER (NOT is_first AND NOT differs) AS n_unchanged,
       count(*) FILTER (NOT is_first AND differs) AS n_changed
FROM compared
GROUP BY ALL
