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
)
SELECT event_id, account, ts, session_id, user_name FROM attr
