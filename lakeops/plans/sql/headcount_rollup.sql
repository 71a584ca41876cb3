WITH mg AS (
    SELECT DISTINCT m.user_name, m.user_kind, trim(g.part, ' ') AS group_name
    FROM memberships m, unnest(string_split(coalesce(m.member_of, ''), ',')) AS g(part)
    WHERE trim(g.part, ' ') <> ''
),
pt AS (
    SELECT t.division, t.team, mg.user_name, mg.user_kind
    FROM teams t LEFT JOIN mg ON mg.group_name = t.group_name
)
SELECT 'team' AS level, division, team,
       count(DISTINCT CASE WHEN user_kind = 'person' THEN user_name END) AS persons,
       count(DISTINCT CASE WHEN user_kind = 'service' THEN user_name END) AS services
FROM pt GROUP BY division, team
UNION ALL
SELECT 'division', division, NULL,
       count(DISTINCT CASE WHEN user_kind = 'person' THEN user_name END),
       count(DISTINCT CASE WHEN user_kind = 'service' THEN user_name END)
FROM pt GROUP BY division
UNION ALL
SELECT 'all', NULL, NULL,
       count(DISTINCT CASE WHEN user_kind = 'person' THEN user_name END),
       count(DISTINCT CASE WHEN user_kind = 'service' THEN user_name END)
FROM pt
