SELECT object_key,
       CASE WHEN malformed THEN 'malformed'
            WHEN unique_id IS NULL THEN 'no_id'
            WHEN object_key != 'events/event-' || unique_id || '.json' THEN 'wrong_key'
            WHEN NOT valid THEN 'incomplete' END AS problem,
       unique_id, strlen(body)::INTEGER AS body_bytes, modified_at
FROM stored_documents
WHERE problem IS NOT NULL
