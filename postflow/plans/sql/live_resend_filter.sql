SELECT DISTINCT
       unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, poster_name
FROM live_events
