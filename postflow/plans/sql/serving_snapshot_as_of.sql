WITH served AS (
    SELECT *,
           (index_id, title, category, description, follower_count, tag_list, is_image_or_video,
            image_src, downloaded, save_location) AS content,
           first_value(content) OVER (PARTITION BY unique_id ORDER BY event_order DESC) AS latest
    FROM archived_events
)
SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location,
       ingested_at, content IS DISTINCT FROM latest AS changed_since
FROM served
WHERE ingested_at <= '2024-07-01 10:00:00'
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY event_order DESC) = 1
