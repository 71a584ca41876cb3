WITH d AS (SELECT path FROM path_inventory WHERE kind = 'dir'),
s AS (SELECT path, kind, size_bytes, len(list_filter(string_split(path, '/'), lambda x: x <> '')) AS n FROM path_inventory)
SELECT d.path,
       count(*) FILTER (WHERE s.kind = 'file') AS files,
       CAST(coalesce(sum(s.size_bytes) FILTER (WHERE s.kind = 'file'), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(max(s.n - len(list_filter(string_split(d.path, '/'), lambda x: x <> ''))), 0) AS INTEGER) AS max_depth_below
FROM d LEFT JOIN s ON starts_with(s.path, d.path || '/')
GROUP BY d.path
