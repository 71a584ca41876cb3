WITH due AS (
    SELECT i.*, 'root' AS o, 'grp_' || d.division AS g, '2775' AS m
    FROM path_inventory i JOIN (SELECT DISTINCT division FROM teams) d ON i.path = '/lake/' || d.division
    UNION ALL
    SELECT i.*, t.account, t.group_name, CASE WHEN i.kind = 'dir' THEN '2770' ELSE '0660' END
    FROM path_inventory i JOIN teams t
      ON i.path = '/lake/' || t.division || '/' || t.team OR starts_with(i.path, '/lake/' || t.division || '/' || t.team || '/')
),
repairs AS (
    SELECT path, CASE WHEN owner IS DISTINCT FROM o THEN o END AS new_owner, CASE WHEN group_name IS DISTINCT FROM g THEN g END AS new_group,
           CASE WHEN coalesce(lpad(mode, 4, '0') <> m OR length(mode) > 4, true) THEN m END AS new_mode
    FROM due
)
SELECT * FROM repairs WHERE coalesce(new_owner, new_group, new_mode) IS NOT NULL
