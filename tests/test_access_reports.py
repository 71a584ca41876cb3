"""Access reports on hand-made people, teams and paths, with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeops.functions import dims
from lakeops.operators import access, paths

INV = "path string, kind string, size_bytes long, owner string, group_name string, mode string"
MEMBERS = "user_name string, user_kind string, member_of string"


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame(
        [("ops", "red", "g_red", "svc_red", ["g_red", "g_admin", "g_red"]), ("ops", "blue", "g_blue", "svc_blue", ["g_blue"]),
         ("lab", "idle", "g_idle", "svc_idle", [])],
        "division string, team string, group_name string, account string, account_groups array<string>",
    )


def test_headcounts_count_people_once_and_show_empty_teams(spark, teams):
    members = spark.createDataFrame(
        [("ann", "person", "g_red,g_blue"), ("bob", "person", "g_red"), ("bob", "person", "g_red"), ("svc_red", "service", "g_red"),
         ("cy", None, "g_red"), ("dee", "person", None)], MEMBERS,
    )
    rows = {(r.level, r.division, r.team): (r.persons, r.services) for r in access.headcount_rollup(members, teams).collect()}
    assert rows == {
        ("team", "ops", "red"): (2, 1), ("team", "ops", "blue"): (1, 0), ("team", "lab", "idle"): (0, 0),
        ("division", "ops", None): (2, 1), ("division", "lab", None): (0, 0), ("all", None, None): (2, 1),
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_sessions_are_allowed_by_the_smallest_shared_group(spark, teams, monkeypatch, broadcast):
    if not broadcast:  # as with a dimension too large to broadcast, and busy and missing users
        monkeypatch.setattr(access, "lookup_join", lambda b, d, bk, k, also, scanned: dims.salted_join(b, d, bk, k, hot=["ann", None], also=also))
    groups = spark.createDataFrame(
        [("ann", "g_red", 0), ("ann", "g_admin", 1), ("bob", "g_blue", 0), (None, "g_red", 0)], "user_name string, group_name string, distance int"
    )
    sessions = spark.createDataFrame(
        [(1, "ann", "svc_red"), (1, "ann", "svc_red"), (2, "ann", "svc_blue"), (3, "bob", "svc_blue"), (4, None, "svc_red"),
         (5, "eve", "svc_red"), (6, "ann", "unknown"), (7, "ann", None)],
        "session_id long, user_name string, account string",
    )
    out = sorted((r.session_id, r.allowed, r.via_group) for r in access.authorize_sessions(sessions, groups, teams).collect())
    assert out == [(1, True, "g_admin"), (2, False, None), (3, True, "g_blue"), (4, False, None), (5, False, None), (6, False, None), (7, False, None)]


def test_matrix_names_the_class_that_decides(spark, teams):
    inventory = spark.createDataFrame(
        [("/lake/a", "dir", 0, "svc_red", "g_blue", "2750"), ("/lake/b", "dir", 0, None, None, None),
         ("/lake/a/f", "file", 1, "svc_red", "g_blue", "0640"), ("/1/2/3/4/5", "dir", 0, "x", "y", "0777")], INV,
    )
    groups = spark.createDataFrame([("svc_blue", "g_blue")], "user_name string, group_name string")
    out = {(r.path, r.team): (r["class"], r.perms) for r in access.access_matrix(inventory, teams, groups).collect()}
    assert out == {
        ("/lake/a", "red"): ("owner", "rwx"), ("/lake/a", "blue"): ("group", "r-x"), ("/lake/a", "idle"): ("other", "---"),
        **{("/lake/b", t): ("other", None) for t in ("red", "blue", "idle")},
    }


def test_entries_below_setgid_directories_should_carry_their_group(spark):
    inventory = spark.createDataFrame(
        [("/s", "dir", 0, "o", "g1", "2770"), ("/s/same", "file", 1, "o", "g1", "0640"), ("/s/other", "file", 1, "o", "g2", "0640"),
         ("/plain", "dir", 0, "o", "g1", "0770"), ("/plain/x", "file", 1, "o", "g2", "0640")], INV,
    )
    out = {r.path: (r.expected_group, r.matches) for r in access.inherited_group(inventory).collect()}
    assert out == {"/s/same": ("g1", True), "/s/other": ("g1", False)}


@pytest.mark.parametrize("hot", [[], ["/lake/p"]])
def test_access_to_a_busy_path_is_the_same_with_its_events_split(spark, monkeypatch, hot):
    monkeypatch.setattr(access, "hot_keys", lambda *_: hot)
    inventory = spark.createDataFrame([("/lake/p", "file", 1, "svc", "grp", "0640")], INV)
    events = spark.range(60).selectExpr(
        "id % 50 as event_id", "case when id % 50 < 10 then 'svc' when id % 50 < 20 then 'mate' else 'guest' end as account",
        "'/lake/p' as path", "'read' as action",
    )
    groups = spark.createDataFrame([("mate", "grp"), ("absent", "grp")], "user_name string, group_name string")
    found = access.effective_access(access.distinct_events(events), inventory, groups, scanned=events)
    out = {r.event_id: (r["class"], r.allowed) for r in found.collect()}
    assert found.count() == 50
    assert out == {i: ("owner", True) if i < 10 else ("group", True) if i < 20 else ("other", False) for i in range(50)}


def test_orphans_by_first_reason(spark):
    teams = spark.createDataFrame(
        [("sales", "emea", "g_emea", "svc", ["g_emea"])],
        "division string, team string, group_name string, account string, account_groups array<string>",
    )
    members = spark.createDataFrame([("ann", "person", "g_emea"), (None, "person", "g_emea")], MEMBERS)
    inventory = spark.createDataFrame(
        [("/lake/sales/emea/1", "file", 1, None, "g_x", "0640"), ("/lake/sales/emea/2", "file", 1, "gone", "g_emea", "0640"),
         ("/lake/sales/emea/3", "file", 1, "ann", "g_x", "0640"), ("/lake/sales/emea/4", "file", 1, "root", "g_emea", "0640"),
         ("/tmp/5", "file", 1, "ann", "g_x", "0640")], INV,
    )
    out = {r.path[-1]: r.reason for r in paths.orphaned_paths(inventory, members, teams).collect()}
    assert out == {"1": "no owner", "2": "unknown owner", "3": "foreign group"}


def test_denied_events_on_another_teams_area(spark):
    teams = spark.createDataFrame(
        [("d", "one", "g1", "svc1", ["g1"]), ("d", "two", "g2", "svc2", ["g2"])],
        "division string, team string, group_name string, account string, account_groups array<string>",
    )
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "/lake/d/two/f", "svc1", True), (1, "/lake/d/two/f", "svc1", True), (2, "/lake/d/one/f", "svc1", True),
            (3, "/lake/d/two/f", "svc1", False), (4, "/lake/d/two/f", "svc1", None), (5, "/lake/d/two/f", "nobody", True), (6, None, "svc1", True)]
    events = spark.createDataFrame(
        [(i, t, a, p, "read", d) for i, p, a, d in rows],
        "event_id long, ts timestamp_ntz, account string, path string, action string, denied boolean",
    )
    out = [(r.event_id, r.actor_team, r.owner_team) for r in access.cross_team_attempts(events, teams).collect()]
    assert out == [(1, "one", "two")]


def test_accounts_open_further_accounts(spark):
    from lakeops.operators import access

    memberships = spark.createDataFrame(
        [("ann", "person", "red"), ("bob", "person", None), ("svc_a", "service", "green"), ("svc_b", "service", "blue"), ("svc_c", "service", "red")],
        "user_name string, user_kind string, member_of string",
    )
    parents = spark.createDataFrame([("red", "top"), ("top", None)], "group_name string, parent string")
    teams = spark.createDataFrame(
        [("svc_a", ["top", None]), ("svc_b", ["green", "green"]), ("svc_c", ["blue"]), ("svc_d", ["grey"])], "account string, account_groups array<string>"
    )
    sessions = spark.createDataFrame([("ann", "svc_b", 1), ("ann", "svc_b", 3), ("ann", "svc_d", 9), ("bob", "svc_a", 2)], "user_name string, account string, ts int")
    found = {tuple(r) for r in access.access_recertification(memberships, parents, teams, sessions).collect()}
    assert found == {("ann", "svc_a", 1, 0, None), ("ann", "svc_b", 2, 2, 3), ("ann", "svc_c", 3, 0, None)}


def test_repairs_of_owner_group_and_mode(spark):
    from lakeops.operators import paths

    teams = spark.createDataFrame([("ops", "it", "grp_ops", "svc_ops")], "team string, division string, group_name string, account string")
    entries = spark.createDataFrame([
        ("/lake/it", "dir", "root", "grp_it", "02775"), ("/lake/it/ops", "dir", "svc_ops", "grp_ops", "2775"),
        ("/lake/it/ops/.a/b", "file", None, "grp_ops", "660"), ("/lake/it/ops/c", "file", "svc_ops", "x", None),
        ("/lake/it/opsx", "dir", None, None, None), ("/lake", "dir", None, None, None), ("/lake/it/ops/d", "file", "svc_ops", "grp_ops", "rw-"),
    ], "path string, kind string, owner string, group_name string, mode string")
    assert {tuple(r) for r in paths.permission_repairs(entries, teams).collect()} == {
        ("/lake/it/ops", None, None, "2770"), ("/lake/it/ops/.a/b", "svc_ops", None, None),
        ("/lake/it/ops/c", None, "grp_ops", "0660"), ("/lake/it/ops/d", None, None, "0660"),
    }


def test_outages_end_with_the_next_good_run(spark):
    import datetime as dt

    from lakeops.operators import checks

    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    log = spark.createDataFrame([
        (1, "x", "PASS", at(0)), (2, "x", " fail", at(1)), (2, "x", "PASS", at(2)), (3, "y", "PASS", at(3)),
        (5, "x", "FAIL", at(9)), (4, "x", "FAIL", at(9)), (6, "x", "WARNING", at(9)), (7, "x", None, at(10)), (8, "x", "FAIL", at(11)),
    ], "run_id long, name string, status string, ts timestamp_ntz").selectExpr("*", "'c' AS category")
    found = {tuple(r)[1:] for r in checks.permission_outages(log).collect()}
    assert found == {("x", 2, at(1), 3, 6, at(9)), ("x", 8, at(11), 1, None, None)}
