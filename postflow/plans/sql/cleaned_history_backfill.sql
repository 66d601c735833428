SELECT unique_id, index_id, title, category, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, poster_name,
       ingested_at, src_partition, src_offset,
       date_trunc('month', ingested_at)::DATE AS ingest_month,
       if(ingest_month BETWEEN '2024-03-01' AND '2024-05-01', 2, 1) AS run_id
FROM archived_events
