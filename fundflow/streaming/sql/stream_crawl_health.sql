WITH fetches AS (
    SELECT 'activity_pages' AS source, fetch_id, fetched_at, status, strlen(html) AS n_bytes FROM activity_pages
    UNION SELECT 'manager_pages', fetch_id, fetched_at, status, strlen(html) FROM manager_pages
    UNION SELECT 'index_pages', fetch_id, fetched_at, status, strlen(html) FROM index_pages
)
SELECT source, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, count(*) AS n_fetches,
       count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status IS NULL) AS n_timeouts, n_fetches - n_ok - n_throttled - n_timeouts AS n_other,
       coalesce(sum(n_bytes) FILTER (status = 200), 0)::BIGINT AS ok_bytes,
       (n_fetches - n_ok) / n_fetches AS failure_rate
FROM fetches
GROUP BY source, hour_start
