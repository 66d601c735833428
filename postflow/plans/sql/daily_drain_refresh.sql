SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM (
    SELECT * FROM archived_events
    UNION ALL
    SELECT * FROM live_events ANTI JOIN raw_rows USING (src_partition, src_offset)
)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY event_order DESC) = 1
