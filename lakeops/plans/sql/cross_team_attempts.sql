WITH cross_team AS (
    SELECT DISTINCT e.event_id, e.ts, e.account, a.team AS actor_team, o.team AS owner_team, e.path, e.action
    FROM file_events e
    JOIN teams a ON a.account = e.account
    JOIN teams o ON starts_with(e.path, '/lake/' || o.division || '/' || o.team || '/')
    WHERE e.denied AND a.team <> o.team
)
SELECT * FROM cross_team
