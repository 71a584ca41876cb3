WITH RECURSIVE ev AS (
    SELECT DISTINCT event_id, account, ts, path FROM file_events
    WHERE action IN ('write', 'delete', 'chmod') AND denied = false
),
cands AS (
    SELECT ev.event_id, s.session_id, s.user_name, s.account,
        row_number() OVER (PARTITION BY ev.event_id ORDER BY s.ts DESC, s.session_id DESC) AS rn
    FROM ev JOIN sessions s
      ON s.account = ev.account AND s.ts <= ev.ts AND s.ts >= ev.ts - INTERVAL 1 HOUR
),
direct AS (
    SELECT DISTINCT m.user_name, trim(g.part, ' ') AS group_name
    FROM memberships m, unnest(string_split(coalesce(m.member_of, ''), ',')) AS g(part)
    WHERE trim(g.part, ' ') <> ''
),
reach(user_name, group_name) AS (
    SELECT user_name, group_name FROM direct
    UNION
    SELECT r.user_name, e.parent FROM reach r JOIN group_parents e ON e.group_name = r.group_name
    WHERE e.parent IS NOT NULL
),
rights AS (
    SELECT DISTINCT r.user_name, a.account
    FROM reach r JOIN (SELECT account, unnest(account_groups) AS group_name FROM teams) a ON a.group_name = r.group_name
),
judged AS (
    SELECT ev.*, c.session_id, c.user_name,
        CASE WHEN c.session_id IS NOT NULL THEN r.user_name IS NOT NULL END AS allowed
    FROM ev LEFT JOIN cands c ON c.event_id = ev.event_id AND c.rn = 1
    LEFT JOIN rights r ON r.user_name = c.user_name AND r.account = c.account
),
last AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY ts DESC, event_id DESC) AS rn,
        count(*) OVER (PARTITION BY path) AS changes,
        count(*) FILTER (WHERE NOT allowed) OVER (PARTITION BY path) AS unauthorized_changes
    FROM judged
)
SELECT i.path, coalesce(l.changes, 0) AS changes, l.ts AS changed_at, l.account, l.user_name, l.allowed,
    coalesce(l.unauthorized_changes, 0) AS unauthorized_changes
FROM path_inventory i LEFT JOIN last l ON l.path = i.path AND l.rn = 1
WHERE i.kind = 'file'
