SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM (
    SELECT * FROM live_posts
    UNION ALL
    SELECT * FROM cleaned
    WHERE origin = 'store'
      AND object_key NOT IN (SELECT 'events/event-' || unique_id || '.json' FROM live_posts)
)
