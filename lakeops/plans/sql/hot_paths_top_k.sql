WITH de AS (SELECT DISTINCT * FROM file_events),
p AS (
    SELECT path, count(*) AS events, count(*) FILTER (WHERE denied) AS denied, count(DISTINCT account) AS accounts
    FROM de GROUP BY path
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, path) AS INTEGER) AS rank, path, events, denied, accounts
FROM p ORDER BY events DESC, path LIMIT 20
