WITH paired AS (
    SELECT unique_id, b.ingested_at AS batch_ingested_at, l.ingested_at AS live_ingested_at,
           list_where(
               ['category', 'description', 'downloaded', 'follower_count', 'image_src', 'index_id',
                'is_image_or_video', 'save_location', 'tag_list', 'title'],
               [b.category IS DISTINCT FROM l.category,
                b.description IS DISTINCT FROM l.description,
                b.downloaded IS DISTINCT FROM l.downloaded,
                b.follower_count IS DISTINCT FROM l.follower_count,
                b.image_src IS DISTINCT FROM l.image_src,
                b.index_id IS DISTINCT FROM l.index_id,
                b.is_image_or_video IS DISTINCT FROM l.is_image_or_video,
                b.save_location IS DISTINCT FROM l.save_location,
                b.tag_list IS DISTINCT FROM l.tag_list,
                b.title IS DISTINCT FROM l.title]
           ) AS differing
    FROM archived_posts b
    FULL JOIN live_posts l USING (unique_id)
)
SELECT unique_id,
       CASE WHEN live_ingested_at IS NULL THEN 'batch_only'
            WHEN batch_ingested_at IS NULL THEN 'live_only'
            WHEN differing = [] THEN 'same'
            ELSE 'different' END AS status,
       if(status = 'different', differing, []) AS differing_columns,
       batch_ingested_at, live_ingested_at
FROM paired
