WITH fetches AS (
    SELECT 'activity_pages' AS feed, fetch_id, url, status, fetched_at, html FROM activity_pages
    UNION SELECT 'manager_pages', fetch_id, url, status, fetched_at, html FROM manager_pages
    UNION SELECT 'index_pages', fetch_id, url, status, fetched_at, html FROM index_pages
), compared AS (
    SELECT *, row_number() OVER (PARTITION BY feed, url, html) = 1 AS is_first_copy,
           lag(if(status = 200, html, NULL) IGNORE NULLS)
               OVER (PARTITION BY feed, url ORDER BY fetched_at, fetch_id) AS shown_before
    FROM fetches
)
SELECT feed, url, count(*) AS n_fetches, count(DISTINCT html) AS n_bodies,
       coalesce(sum(strlen(html)), 0)::BIGINT AS raw_bytes,
       coalesce(sum(strlen(html)) FILTER (is_first_copy), 0)::BIGINT AS kept_bytes,
       count(*) FILTER (status = 200 AND html <> shown_before) AS n_changes
FROM compared
GROUP BY feed, url
