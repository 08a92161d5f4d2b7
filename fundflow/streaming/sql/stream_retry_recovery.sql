WITH fetches AS (SELECT DISTINCT fetch_id, url, status, fetched_at FROM activity_pages)
SELECT failure.fetch_id, failure.url, failure.status, failure.fetched_at AS failed_at,
       retry.fetch_id AS recovery_fetch_id, retry.fetched_at AS recovered_at
FROM fetches AS failure
LEFT JOIN fetches AS retry
  ON retry.url = failure.url AND retry.status = 200
 AND epoch_us(retry.fetched_at) - epoch_us(failure.fetched_at) BETWEEN 1 AND 3600000000
WHERE failure.status IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY failure.fetch_id ORDER BY retry.fetched_at, retry.fetch_id) = 1
