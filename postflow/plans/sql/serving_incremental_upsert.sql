SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location,
       ingested_at, src_partition, src_offset,
       CASE WHEN origin = 'archive' THEN 'kept'
            WHEN count(*) OVER post = 2 THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT * FROM archived_posts UNION ALL SELECT * FROM live_posts)
WINDOW post AS (PARTITION BY unique_id)
QUALIFY row_number() OVER (post ORDER BY event_order DESC, origin = 'archive' DESC) = 1
