-- Uses: directory_rows
WITH sightings AS (
    SELECT code AS id, fetched_at, fetch_id, min(label) AS fund
    FROM directory_rows
    WHERE row_pos > 0 AND code IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS nth,
           row_number() OVER (PARTITION BY id, fund ORDER BY fetched_at, fetch_id) AS nth_of_name
    FROM sightings
), runs AS (
    SELECT id, fund, min(nth) AS start, min(fetched_at) AS valid_from, count(*) AS n_sightings
    FROM numbered
    GROUP BY id, fund, nth - nth_of_name
)
SELECT id, (row_number() OVER history)::INTEGER AS version, fund, valid_from,
       lead(valid_from) OVER history AS valid_to, n_sightings
FROM runs
WINDOW history AS (PARTITION BY id ORDER BY start)
