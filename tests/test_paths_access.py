"""Path-inventory and access-audit semantics on hand-made rows."""

from __future__ import annotations

import datetime as dt

from lakeops.operators import access, paths

INV = "path string, kind string, size_bytes long, owner string, group_name string, mode string"


def test_tree_listing_order_hidden_and_last(spark):
    rows = [
        ("/r", "dir", 0, "o", "g", "2770"),
        ("/r/a", "dir", 0, "o", "g", "2770"),
        ("/r/a/b", "file", 5, "o", "g", "0640"),
        ("/r/a.txt", "file", 7, "o", "g", "0640"),
        ("/r/.hidden", "dir", 0, "o", "g", "2770"),
        ("/r/.hidden/visible.txt", "file", 3, "o", "g", "0640"),
        ("/r/empty", "dir", 0, "o", "g", "2770"),
    ]
    inv = spark.createDataFrame(rows, INV)
    out = sorted(paths.tree_listing(inv, "/r").collect(), key=lambda r: r.ordinal)
    assert [r.path for r in out] == ["/r/a", "/r/a/b", "/r/a.txt", "/r/empty"]
    assert {r.path: r.is_last for r in out} == {"/r/a": False, "/r/a/b": True, "/r/a.txt": False, "/r/empty": True}
    assert [r.depth for r in out] == [1, 2, 1, 1]
    assert [r.path for r in paths.tree_listing(inv, "/r", max_depth=1).collect()] != []
    assert all(r.depth == 1 for r in paths.tree_listing(inv, "/r", max_depth=1).collect())
    files = paths.tree_listing(inv, "/r", kinds="file").collect()
    assert {r.path: r.is_last for r in files} == {"/r/a/b": True, "/r/a.txt": True}
    counts = paths.tree_totals(inv, "/r").collect()[0]
    assert (counts.directories, counts.files) == (2, 2)


def test_group_cycle_self_loop_and_distances(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "b"), ("d", "d"), ("a", "b"), ("e", None)], "group_name string, parent string"
    )
    depth = {r.group_name: r for r in access.group_nesting_depth(edges).collect()}
    assert (depth["a"].ancestors, depth["a"].max_distance, depth["a"].in_cycle) == (2, 2, False)
    assert (depth["b"].ancestors, depth["b"].in_cycle) == (2, True)
    assert (depth["d"].ancestors, depth["d"].max_distance, depth["d"].in_cycle) == (1, 1, True)
    assert (depth["e"].ancestors, depth["e"].in_cycle) == (0, False)
    members = spark.createDataFrame(
        [("u1", "person", " a, a,,"), ("u2", "person", None), ("u3", "person", "")], "user_name string, user_kind string, member_of string"
    )
    eg = {(r.user_name, r.group_name): r.distance for r in access.effective_groups(members, edges).collect()}
    assert eg == {("u1", "a"): 0, ("u1", "b"): 1, ("u1", "c"): 2}


def test_owner_class_decides_even_with_fewer_rights(spark):
    inv = spark.createDataFrame([("/lake/x/t/f", "file", 1, "svc", "grp", "0470")], INV)
    events = spark.createDataFrame(
        [(1, "svc", "/lake/x/t/f", "write"), (2, "other", "/lake/x/t/f", "write"), (3, "svc", "/lake/x/t/gone", "read")],
        "event_id long, account string, path string, action string",
    )
    groups = spark.createDataFrame([("other", "grp")], "user_name string, group_name string")
    out = {r.event_id: (r["class"], r.allowed) for r in access.effective_access(events, inv, groups).collect()}
    assert out == {1: ("owner", False), 2: ("group", True), 3: ("missing", None)}


def test_attribution_ties_tolerance_and_no_session(spark):
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    sessions = spark.createDataFrame(
        [(1, t, "ann", "svc"), (2, t, "bob", "svc"), (3, t - dt.timedelta(hours=2), "cy", "svc"), (4, t, None, "svc2")],
        "session_id long, ts timestamp_ntz, user_name string, account string",
    )
    events = spark.createDataFrame(
        [
            (10, t + dt.timedelta(seconds=37), "svc"),
            (11, t, "svc"),
            (12, t + dt.timedelta(hours=1), "svc"),
            (13, t + dt.timedelta(hours=1, microseconds=1), "svc"),
            (14, t - dt.timedelta(hours=3), "svc"),
            (15, t, "svc2"),
        ],
        "event_id long, ts timestamp_ntz, account string",
    )
    out = {r.event_id: (r.session_id, r.user_name) for r in access.attribute_file_events(events, sessions).collect()}
    assert out == {10: (2, "bob"), 11: (2, "bob"), 12: (2, "bob"), 13: (None, None), 14: (None, None), 15: (4, None)}


def test_session_overlaps_respect_the_tolerance(spark):
    t = dt.datetime(2024, 3, 1, 10, 59, 0)
    sessions = spark.createDataFrame(
        [(1, t, "ann", "svc"), (2, t + dt.timedelta(minutes=60), "bob", "svc"), (3, t + dt.timedelta(minutes=61), "cy", "svc"),
         (4, t, "ann", "svc"), (5, t, None, "svc")],
        "session_id long, ts timestamp_ntz, user_name string, account string",
    )
    pairs = {(r.session_a, r.session_b, r.gap_seconds) for r in access.session_overlaps(sessions).collect()}
    assert pairs == {(1, 2, 3600), (2, 3, 60), (2, 4, 3600)}


def test_activity_sessions_continue_across_time_buckets(spark):
    t = dt.datetime(2024, 3, 1, 0, 50, 0)
    # Every 20 minutes for five hours (one session over several hour buckets),
    # then a 31-minute gap, a repeated row and a second account.
    rows = [(i, t + dt.timedelta(minutes=20 * i), "svc", i % 2 == 0) for i in range(16)]
    last = rows[-1][1]
    rows += [(100, last + dt.timedelta(minutes=31), "svc", False), (100, last + dt.timedelta(minutes=31), "svc", False)]
    rows += [(200, t, "other", None)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, account string, denied boolean")
    out = sorted((r.account, r.session_no, r.events, r.denied) for r in access.account_activity_sessions(events).collect())
    assert out == [("other", 1, 1, 0), ("svc", 1, 16, 8), ("svc", 2, 1, 0)]
