WITH cells AS (
    SELECT date_trunc('month', r.ingested_at)::DATE AS month_start,
           unnest(['title', 'description', 'poster_name', 'follower_count', 'tag_list', 'image_src'])
               AS field_name,
           unnest([r.title, r.description, r.poster_name, r.follower_count, r.tag_list, r.image_src])
               AS sent,
           unnest([c.title, c.description, c.poster_name, nullif(c.follower_text, 'User Info Error'),
                   c.tag_list, c.image_src]) AS kept
    FROM raw_events r
    JOIN archived_events c USING (src_partition, src_offset)
)
SELECT month_start, field_name, count(*) AS n_events, count(*) - count(sent) AS n_null,
       count(sent) - count(kept) AS n_placeholder, count(*) FILTER (sent = '') AS n_empty,
       (n_null + n_placeholder) / n_events AS missing_share
FROM cells
GROUP BY month_start, field_name
