SELECT ingested_at, src_partition, src_offset,
       category, index, unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM records
LEFT JOIN (SELECT src_partition, max(src_offset) AS topic_end FROM raw_rows GROUP BY ALL)
    USING (src_partition)
WHERE topic_end IS NULL OR src_offset > topic_end
