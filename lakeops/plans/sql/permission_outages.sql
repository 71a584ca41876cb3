-- Every failing run whose predecessor did not fail starts a series; the next good run ends it.
WITH runs AS (SELECT run_id, min(ts) AS started FROM check_log GROUP BY run_id),
seen AS (
    SELECT category, name, run_id, bool_or(coalesce(upper(trim(status)) = 'FAIL', false)) AS failed
    FROM check_log GROUP BY category, name, run_id
),
numbered AS (
    SELECT *, row_number() OVER w AS n, coalesce(lag(failed) OVER w, false) AS failed_before, count(*) OVER (PARTITION BY category, name) AS total
    FROM seen JOIN runs USING (run_id)
    WINDOW w AS (PARTITION BY category, name ORDER BY started, run_id)
),
ahead AS (
    SELECT *, min(CASE WHEN NOT failed THEN n END) OVER (
        PARTITION BY category, name ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS good_n
    FROM numbered
)
SELECT a.category, a.name, a.run_id AS first_run_id, a.started, coalesce(a.good_n, a.total + 1) - a.n AS failed_runs,
       g.run_id AS recovered_run_id, g.started AS recovered
FROM ahead a LEFT JOIN numbered g ON g.category = a.category AND g.name = a.name AND g.n = a.good_n
WHERE a.failed AND NOT a.failed_before
