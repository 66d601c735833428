WITH latest AS (
    SELECT * FROM raw_events
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY ingested_at DESC, src_partition DESC, src_offset DESC
    ) = 1
)
SELECT object_key, if(e.unique_id IS NULL, 'not_archived', 'differs') AS problem, d.unique_id,
       modified_at, e.ingested_at AS archived_at
FROM stored_documents d
LEFT JOIN latest e ON e.unique_id = d.unique_id
WHERE d.unique_id IS NOT NULL
  AND (d.category, d.index, d.unique_id, d.title, d.description, d.poster_name, d.follower_count,
       d.tag_list, d.is_image_or_video, d.image_src, d.downloaded, d.save_location)
      IS DISTINCT FROM
      (e.category, e.index, e.unique_id, e.title, e.description, e.poster_name, e.follower_count,
       e.tag_list, e.is_image_or_video, e.image_src, e.downloaded, e.save_location)
