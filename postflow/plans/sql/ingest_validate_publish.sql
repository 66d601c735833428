SELECT category, index, unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM requests
WHERE valid
