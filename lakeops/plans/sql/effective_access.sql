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
ev AS (SELECT DISTINCT * FROM file_events),
classed AS (
    SELECT ev.event_id, ev.account, ev.path, ev.action, r.mode,
        CASE WHEN r.path IS NULL THEN 'missing'
             WHEN ev.account = r.owner THEN 'owner'
             WHEN EXISTS (SELECT 1 FROM eg WHERE eg.user_name = ev.account AND eg.group_name = r.group_name) THEN 'group'
             ELSE 'other' END AS class
    FROM ev LEFT JOIN path_inventory r ON r.path = ev.path
)
SELECT event_id, account, path, action, class,
    CASE WHEN class = 'missing' THEN NULL
         ELSE ((CASE class
            WHEN 'owner' THEN CAST(substr(mode, length(mode) - 2, 1) AS INTEGER)
            WHEN 'group' THEN CAST(substr(mode, length(mode) - 1, 1) AS INTEGER)
            ELSE CAST(substr(mode, length(mode), 1) AS INTEGER) END)
            & (CASE action WHEN 'read' THEN 4 WHEN 'list' THEN 4 WHEN 'write' THEN 2
                           WHEN 'delete' THEN 2 WHEN 'chmod' THEN 2 WHEN 'exec' THEN 1 END)) <> 0
    END AS allowed
FROM classed
