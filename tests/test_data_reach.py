"""Which files people reach through service accounts, on a small made-up lake."""

from __future__ import annotations

from lakeops.operators import access


def test_reach_needs_every_directory_on_the_way(spark):
    entries = [
        ("/lake", "dir", None, "root", "g_all", "0755"), ("/lake/d", "dir", None, "root", "g_all", "0755"),
        ("/lake/d/one", "dir", None, "svc_one", "g_one", "0750"), ("/lake/d/two", "dir", None, "svc_two", "g_two", "0751"),
        ("/lake/d/two/shut", "dir", None, "svc_two", "g_two", "0700"),
        ("/lake/d/one/a", "file", 10, "svc_one", "g_one", "0640"), ("/lake/d/one/.b", "file", None, "x", "g_one", "0620"),
        ("/lake/d/one/odd", "file", 7, "svc_one", "g_one", "9x"), ("/lake/d/one/none", "file", 7, "svc_one", "g_one", None),
        ("/lake/d/two/c", "file", 5, "svc_two", "g_two", "0644"), ("/lake/d/two/d", "file", 3, None, None, "0602"),
        ("/lake/d/two/shut/e", "file", 9, "x", "x", "0666"), ("/lake/d/two/unlisted/f", "file", 9, "x", "x", "0666"),
    ]
    inventory = spark.createDataFrame(entries, "path string, kind string, size_bytes long, owner string, group_name string, mode string")
    teams = spark.createDataFrame(
        [("one", "d", "g_one", "svc_one", ["g_one", "g_one"]), ("two", "d", "g_two", "svc_two", ["g_two"])],
        "team string, division string, group_name string, account string, account_groups array<string>",
    )
    members = [("ann", "person", "g_one"), ("bob", "person", "g_two, g_one"), ("cy", "person", None), ("svc_one", "service", "g_one"), ("svc_two", "service", "")]
    memberships = spark.createDataFrame(members, "user_name string, user_kind string, member_of string")
    parents = spark.createDataFrame([], "group_name string, parent string")
    found = access.person_data_reach(inventory, teams, memberships, parents)
    assert {tuple(r) for r in found.collect()} == {
        # svc_one reads a, changes a and .b, and is any other user below two: reads c, changes d.
        ("ann", "one", 1, 10, 2), ("ann", "two", 1, 5, 1),
        # svc_two owns c and may also enter shut, where e is open to all.
        ("bob", "one", 1, 10, 2), ("bob", "two", 2, 14, 3),
    }


def test_rights_do_not_grow_with_the_people_who_own_files(spark):
    inventory = spark.range(600).selectExpr(
        "concat('/lake/d/one/f', id) AS path", "'file' AS kind", "id AS size_bytes",
        "CASE WHEN id % 3 = 0 THEN 'svc_one' WHEN id % 3 = 1 THEN concat('person', id) END AS owner",
        "CASE WHEN id % 2 = 0 THEN 'g_one' ELSE concat('g', id) END AS group_name", "'0640' AS mode",
    )
    accounts = spark.createDataFrame([("svc_one",), ("svc_two",)], "account string")
    user_groups = spark.createDataFrame([("svc_two", "g_one"), ("ann", "g7")], "user_name string, group_name string")
    entries, rights = access._numbered_rights(inventory, accounts, user_groups)
    assert rights.count() == 4
    found = entries.join(rights, "right").selectExpr("size_bytes % 6 AS k", "readers", "writers").distinct().collect()
    one, two = ["svc_one"], ["svc_two"]
    assert {r.k: (r.readers, r.writers) for r in found} == {
        0: (one + two, one), 3: (one, one), 2: (two, []), 4: (two, []), 1: ([], []), 5: ([], []),
    }
    assert len(found) == 6 and entries.count() == 600
