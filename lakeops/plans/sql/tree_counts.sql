WITH s AS (
    SELECT kind, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM path_inventory
),
v AS (
    SELECT kind, '/' || array_to_string(segs[1:3], '/') AS root FROM s
    WHERE len(segs) > 3 AND NOT list_bool_or(list_transform(segs[4:], lambda x: starts_with(x, '.')))
),
c AS (
    SELECT root, count(*) FILTER (WHERE kind = 'dir') AS directories, count(*) FILTER (WHERE kind = 'file') AS files
    FROM v GROUP BY root
)
SELECT '/lake/' || t.division || '/' || t.team AS root,
       coalesce(c.directories, 0) AS directories, coalesce(c.files, 0) AS files
FROM teams t LEFT JOIN c ON c.root = '/lake/' || t.division || '/' || t.team
