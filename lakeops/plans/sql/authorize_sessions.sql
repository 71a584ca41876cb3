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
ag AS (SELECT DISTINCT account, unnest(account_groups) AS group_name FROM teams)
SELECT s.session_id, s.user_name, s.account,
       min(ag.group_name) IS NOT NULL AS allowed,
       min(ag.group_name) AS via_group
FROM sessions s
LEFT JOIN eg ON eg.user_name = s.user_name
LEFT JOIN ag ON ag.account = s.account AND ag.group_name = eg.group_name
GROUP BY s.session_id, s.user_name, s.account
