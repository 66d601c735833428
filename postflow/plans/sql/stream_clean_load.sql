SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, src_partition, src_offset
FROM live_events
