WITH c AS (
    SELECT path, group_name, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent FROM path_inventory
),
p AS (
    SELECT path, group_name FROM path_inventory
    WHERE mode IS NOT NULL AND (CAST(substr(mode, length(mode) - 3, 1) AS INTEGER) & 2) <> 0 AND length(mode) >= 4
)
SELECT c.path, c.group_name, p.group_name AS expected_group, c.group_name = p.group_name AS matches
FROM c JOIN p ON p.path = c.parent
