WITH RECURSIVE edges AS (
    SELECT DISTINCT group_name, parent FROM group_parents
    WHERE group_name IS NOT NULL AND parent IS NOT NULL
),
groups AS (
    SELECT group_name FROM group_parents WHERE group_name IS NOT NULL
    UNION SELECT parent FROM edges
),
reach(group_name, ancestor, distance) AS (
    SELECT group_name, parent, 1 FROM edges
    UNION
    SELECT r.group_name, e.parent, r.distance + 1
    FROM reach r JOIN edges e ON e.group_name = r.ancestor
    WHERE r.distance < 64
),
best AS (SELECT group_name, ancestor, min(distance) AS distance FROM reach GROUP BY group_name, ancestor),
stats AS (
    SELECT group_name, count(*) AS ancestors, max(distance) AS max_distance, bool_or(group_name = ancestor) AS in_cycle
    FROM best GROUP BY group_name
)
SELECT g.group_name, coalesce(s.ancestors, 0) AS ancestors, CAST(coalesce(s.max_distance, 0) AS INTEGER) AS max_distance,
       coalesce(s.in_cycle, false) AS in_cycle
FROM groups g LEFT JOIN stats s ON s.group_name = g.group_name
