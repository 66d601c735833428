SELECT (row_number() OVER (ORDER BY unique_id))::INTEGER AS position,
       unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM archived_posts
QUALIFY position <= 500
