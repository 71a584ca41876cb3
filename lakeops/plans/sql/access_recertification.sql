-- Groups and accounts as one graph, walked take by take from each person.
WITH RECURSIVE direct AS (
    SELECT DISTINCT user_name, user_kind, trim(g) AS grp FROM memberships, unnest(string_split(member_of, ',')) AS s(g) WHERE trim(g) <> ''
),
nested AS (
    SELECT grp AS start, grp FROM direct
    UNION
    SELECT n.start, p.parent FROM nested n JOIN group_parents p ON p.group_name = n.grp WHERE p.parent IS NOT NULL
),
allowed AS (SELECT DISTINCT account, g AS grp FROM teams, unnest(account_groups) AS s(g)),
takes AS (
    SELECT DISTINCT d.user_name, d.user_kind, a.account FROM direct d JOIN nested n ON n.start = d.grp JOIN allowed a ON a.grp = n.grp
),
walk AS (
    SELECT user_name, account, 1 AS hops FROM takes WHERE user_kind = 'person'
    UNION
    SELECT w.user_name, t.account, w.hops + 1 FROM walk w JOIN takes t ON t.user_name = w.account WHERE w.hops < 30
),
reach AS (SELECT user_name, account, min(hops) AS hops FROM walk GROUP BY ALL)
SELECT r.user_name, r.account, r.hops, count(s.session_id) AS sessions, max(s.ts) AS last_used
FROM reach r LEFT JOIN sessions s ON s.user_name = r.user_name AND s.account = r.account
GROUP BY r.user_name, r.account, r.hops
