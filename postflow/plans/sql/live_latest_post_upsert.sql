SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location,
       ingested_at, src_partition, src_offset, n_events
FROM live_posts
JOIN (SELECT unique_id, count(*) AS n_events FROM live_events GROUP BY ALL) USING (unique_id)
