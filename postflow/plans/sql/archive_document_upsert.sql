SELECT object_key,
       CASE WHEN origin = 'store' THEN 'kept'
            WHEN object_key IN (SELECT object_key FROM archive_objects) THEN 'replaced'
            ELSE 'inserted' END AS action,
       category, index, unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM (
    SELECT * FROM stored_documents
    UNION ALL
    SELECT * REPLACE ('events/event-' || unique_id || '.json' AS object_key)
    FROM records
    WHERE unique_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY object_key
    ORDER BY ingested_at DESC NULLS LAST, src_partition DESC, src_offset DESC
) = 1
