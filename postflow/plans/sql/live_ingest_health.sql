SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_requests,
       count(*) FILTER (valid) AS n_accepted, count(*) FILTER (malformed) AS n_malformed,
       n_requests - n_accepted - n_malformed AS n_bad_fields,
       5 * (n_requests - n_accepted) > n_requests AS alert
FROM requests
GROUP BY window_start
