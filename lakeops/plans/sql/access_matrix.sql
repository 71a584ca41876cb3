WITH RECURSIVE direct AS (
    SELECT DISTINCT m.user_name, trim(g.part, ' ') AS group_name
    FROM memberships m, unnest(string_split(coalesce(m.member_of, ''), ',')) AS g(part)
    WHERE trim(g.part, ' ') <> ''
),
edges AS (
    SELECT DISTINCT group_name, parent FROM group_parents
    WHERE group_name IS NOT NULL AND parent IS NOT NULL
),
reach(user_name, group_name, distance) AS (
    SELECT user_name, group_name, 0 FROM direct
    UNION
    SELECT r.user_name, e.parent, r.distance + 1
    FROM reach r JOIN edges e ON e.group_name = r.group_name
    WHERE r.distance < 64
),
eg AS (
    SELECT user_name, group_name, CAST(min(distance) AS INTEGER) AS distance
    FROM reach GROUP BY user_name, group_name
),
res AS (
    SELECT path, owner, group_name, mode FROM path_inventory
    WHERE kind = 'dir' AND len(list_filter(string_split(path, '/'), lambda x: x <> '')) <= 4
),
grid AS (
    SELECT res.*, t.team, t.account,
        CASE WHEN t.account = res.owner THEN 'owner'
             WHEN EXISTS (SELECT 1 FROM eg WHERE eg.user_name = t.account AND eg.group_name = res.group_name) THEN 'group'
             ELSE 'other' END AS class
    FROM res CROSS JOIN teams t
),
b AS (
    SELECT path, team, class, CASE class
            WHEN 'owner' THEN CAST(substr(mode, length(mode) - 2, 1) AS INTEGER)
            WHEN 'group' THEN CAST(substr(mode, length(mode) - 1, 1) AS INTEGER)
            ELSE CAST(substr(mode, length(mode), 1) AS INTEGER) END AS bits
    FROM grid
)
SELECT path, team, class,
    CASE WHEN bits IS NULL THEN NULL ELSE
        (CASE WHEN bits & 4 <> 0 THEN 'r' ELSE '-' END) ||
        (CASE WHEN bits & 2 <> 0 THEN 'w' ELSE '-' END) ||
        (CASE WHEN bits & 1 <> 0 THEN 'x' ELSE '-' END) END AS perms
FROM b
