WITH ev AS (SELECT DISTINCT event_id, account, ts FROM file_events),
cands AS (
    SELECT ev.event_id, s.session_id, s.user_name,
        row_number() OVER (PARTITION BY ev.event_id ORDER BY s.ts DESC, s.session_id DESC) AS rn
    FROM ev JOIN sessions s
      ON s.account = ev.account AND s.ts <= ev.ts AND s.ts >= ev.ts - INTERVAL 1 HOUR
),
attr AS (
    SELECT ev.event_id, ev.account, ev.ts, c.session_id, c.user_name
    FROM ev LEFT JOIN cands c ON c.event_id = ev.event_id AND c.rn = 1
),
cross_team AS (
    SELECT DISTINCT e.event_id, e.ts, e.account, a.team AS actor_team, o.team AS owner_team, e.path, e.action
    FROM file_events e
    JOIN teams a ON a.account = e.account
    JOIN teams o ON starts_with(e.path, '/lake/' || o.division || '/' || o.team || '/')
    WHERE e.denied AND a.team <> o.team
),
de AS (SELECT DISTINCT * FROM file_events)
SELECT t.team, CAST(date_trunc('month', de.ts) AS DATE) AS month,
       count(*) AS events,
       count(*) FILTER (WHERE de.denied) AS denied,
       count(*) FILTER (WHERE de.event_id IN (SELECT event_id FROM cross_team)) AS cross_team_denied,
       count(*) FILTER (WHERE attr.session_id IS NOT NULL) AS attributed
FROM de JOIN teams t ON t.account = de.account
JOIN attr ON attr.event_id = de.event_id
GROUP BY t.team, month
