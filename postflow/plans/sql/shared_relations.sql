-- The relations that the other statements build on. Timestamps are UTC, without a zone.
WITH RECURSIVE
raw_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM post_events
),
raw_events AS (
    SELECT DISTINCT * FROM raw_rows
),
messages AS (
    SELECT 'topic' AS origin, make_timestamp(epoch_us(ingested_at)) AS ingested_at,
           src_partition, src_offset, payload, try(decode(payload)) AS body
    FROM post_log
    UNION ALL BY NAME
    SELECT 'gateway' AS origin, request_id, make_timestamp(epoch_us(received_at)) AS received_at, body
    FROM post_requests
    UNION ALL BY NAME
    SELECT 'store' AS origin, object_key, make_timestamp(epoch_us(modified_at)) AS modified_at, body
    FROM archive_objects
),
objects AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which JSON does not.
    SELECT *,
           CASE WHEN try(json_type(body)) = 'OBJECT'
                 AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i),\s*[}\]]|nan|inf')
                THEN body END AS object
    FROM messages
),
parsed AS (
    SELECT * EXCLUDE (object),
           CASE WHEN NOT EXISTS (SELECT 1 FROM json_tree(object) GROUP BY parent, key HAVING count(*) > 1)
                THEN object END AS parsed
    FROM objects
),
members AS (
    SELECT *,
           unnest(json_transform(parsed, '{
               "category": "JSON", "index": "JSON", "unique_id": "JSON", "title": "JSON",
               "description": "JSON", "poster_name": "JSON", "follower_count": "JSON",
               "tag_list": "JSON", "is_image_or_video": "JSON", "image_src": "JSON",
               "downloaded": "JSON", "save_location": "JSON"}'))
    FROM parsed
),
converted AS (
    SELECT *,
           list_transform(
               [category, unique_id, title, description, poster_name, follower_count, tag_list,
                is_image_or_video, image_src, save_location],
               lambda v: CASE WHEN json_type(v) NOT IN ('ARRAY', 'OBJECT') THEN v ->> '$' END
           ) AS texts,
           list_transform(
               [index, downloaded],
               lambda v: CASE
                   WHEN json_type(v) = 'BOOLEAN' THEN ((v ->> '$') = 'true')::BIGINT
                   WHEN json_type(v) = 'DOUBLE' THEN try_cast(trunc((v ->> '$')::DOUBLE) AS BIGINT)
                   WHEN regexp_full_match(v ->> '$', '[+-]?[0-9]+') THEN try_cast(v ->> '$' AS BIGINT)
               END
           ) AS numbers
    FROM members
),
decoded AS (
    SELECT * EXCLUDE (texts, numbers) REPLACE (
               texts[1] AS category, numbers[1] AS index, texts[2] AS unique_id, texts[3] AS title,
               texts[4] AS description, texts[5] AS poster_name, texts[6] AS follower_count,
               texts[7] AS tag_list, texts[8] AS is_image_or_video, texts[9] AS image_src,
               numbers[2] AS downloaded, texts[10] AS save_location),
           parsed IS NULL AS malformed,
           list_count(texts) + list_count(numbers) = 12 AS valid
    FROM converted
),
records AS (SELECT * FROM decoded WHERE origin = 'topic'),
requests AS (SELECT * FROM decoded WHERE origin = 'gateway'),
stored_documents AS (SELECT * FROM decoded WHERE origin = 'store'),
uncleaned AS (
    SELECT *, regexp_extract(trim(follower_count, ' '), '^([0-9]+)(?:\.([0-9]+))?([kM]?)$',
                             ['whole', 'fraction', 'unit']) AS parts
    FROM (SELECT 'archive' AS origin, * FROM raw_events
          UNION ALL BY NAME
          SELECT * EXCLUDE (payload, body, parsed) FROM decoded WHERE unique_id IS NOT NULL)
),
cleaned AS (
    SELECT * EXCLUDE (index, parts) REPLACE (
               nullif(title, 'No Title Data Available') AS title,
               nullif(nullif(description, 'No description available'),
                      'No description available Story format') AS description,
               nullif(poster_name, 'User Info Error') AS poster_name,
               try(((nullif(parts.whole, '') || rpad(coalesce(parts.fraction, ''), 6, '0'))::HUGEINT
                    // CASE parts.unit WHEN 'M' THEN 1 WHEN 'k' THEN 1000 ELSE 1000000 END
                   )::BIGINT) AS follower_count,
               nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
               nullif(image_src, 'Image src error.') AS image_src,
               try_cast(downloaded AS INTEGER) AS downloaded),
           try_cast(index AS INTEGER) AS index_id,
           follower_count AS follower_text,
           {'at': ingested_at, 'part': src_partition, 'off': src_offset} AS event_order
    FROM uncleaned
),
archived_events AS (SELECT * FROM cleaned WHERE origin = 'archive'),
live_events AS (SELECT * FROM cleaned WHERE origin = 'topic'),
archived_posts AS (
    SELECT * FROM archived_events
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY event_order DESC) = 1
),
live_posts AS (
    SELECT * FROM live_events
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY event_order DESC) = 1
),
post_tags AS (
    SELECT DISTINCT unique_id, category, poster_name, ingested_at, lower(trim(piece, ' ')) AS tag
    FROM (SELECT *, unnest(string_split(tag_list, ',')) AS piece FROM archived_posts)
    WHERE trim(piece, ' ') != ''
)
