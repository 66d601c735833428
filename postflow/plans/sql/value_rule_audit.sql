SELECT src_partition, src_offset, 'downloaded' AS field_name, unique_id, downloaded::TEXT AS bad_value
FROM raw_events
WHERE downloaded NOT IN (0, 1)
UNION ALL
SELECT src_partition, src_offset, 'is_image_or_video', unique_id, is_image_or_video
FROM raw_events
WHERE is_image_or_video NOT IN ('image', 'video')
UNION ALL
SELECT src_partition, src_offset, 'index', unique_id, index::TEXT
FROM raw_events
WHERE index NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT src_partition, src_offset, 'follower_count', unique_id, follower_text
FROM archived_events
WHERE follower_text != 'User Info Error' AND follower_count IS NULL
