WITH s AS (
    SELECT path, kind, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM path_inventory
),
b AS (
    SELECT path, kind, segs[2:] AS below FROM s
    WHERE len(segs) > 1 AND segs[1:1] = ['lake']
),
v AS (
    SELECT path, kind, below, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent, below[-1] AS name
    FROM b WHERE NOT list_bool_or(list_transform(below, lambda x: starts_with(x, '.'))) 
)
SELECT path, kind, parent, CAST(len(below) AS INTEGER) AS depth,
       name = max(name) OVER (PARTITION BY parent) AS is_last,
       row_number() OVER (ORDER BY below) AS ordinal
FROM v
