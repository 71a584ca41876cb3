WITH known AS (SELECT user_name FROM memberships UNION SELECT 'root'),
tagged AS (
    SELECT p.*, t.group_name AS team_group, t.team
    FROM path_inventory p
    LEFT JOIN teams t ON p.path = '/lake/' || t.division || '/' || t.team
                      OR starts_with(p.path, '/lake/' || t.division || '/' || t.team || '/')
),
r AS (
    SELECT path, owner, group_name,
        CASE WHEN owner IS NULL THEN 'no owner'
             WHEN owner NOT IN (SELECT user_name FROM known WHERE user_name IS NOT NULL) THEN 'unknown owner'
             WHEN team IS NOT NULL AND group_name IS DISTINCT FROM team_group THEN 'foreign group' END AS reason
    FROM tagged
)
SELECT * FROM r WHERE reason IS NOT NULL
