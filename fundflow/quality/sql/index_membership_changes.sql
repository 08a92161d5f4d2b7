-- Uses: constituent_rows
WITH sightings AS (
    SELECT *, list_filter(cells, lambda c, i: header[i] IN ('Symbol', 'Ticker'))[1] AS symbol FROM constituent_rows
), placed AS (
    SELECT list_name, symbol,
           rank() OVER (PARTITION BY list_name, page ORDER BY fetched_at, fetch_id) = 1 AS opens,
           rank() OVER (PARTITION BY list_name, page ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS closes
    FROM sightings
    WHERE symbol IS NOT NULL
)
SELECT list_name, symbol, if(bool_or(closes), 'joined', 'left') AS movement
FROM placed
GROUP BY list_name, symbol
HAVING bool_or(opens) <> bool_or(closes)
