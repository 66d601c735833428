SELECT q.request_id, q.unique_id, q.received_at, count(r.unique_id) AS n_matches,
       min(r.ingested_at) AS published_at, n_matches > 0 AS delivered
FROM requests q
LEFT JOIN records r
    ON r.unique_id = q.unique_id
   AND r.ingested_at BETWEEN q.received_at AND q.received_at + INTERVAL 5 MINUTES
WHERE q.valid
GROUP BY q.request_id, q.unique_id, q.received_at
