"""Path-inventory analytics over a data-lake listing (path, kind, size_bytes, ...).

Paths are absolute and '/'-separated; every parent directory is listed. A name
starting with '.' hides itself and its subtree. Ordering is by the segment
array in binary order, which is depth-first order (sorting path text would put
'a.txt' between 'a' and 'a/b').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions import paths as P
from lakeops.functions.dims import lookup_join, salted_join, sized_broadcast
from lakeops.operators.ordinal import with_ordinal


def _root_segments(root: str) -> list[str]:
    return [s for s in root.split("/") if s]


def tree_listing(inventory: DataFrame, root: str, max_depth: int | None = None, kinds: str = "both") -> DataFrame:
    """Visible entries strictly below ``root`` with parent, depth, last-sibling flag
    and depth-first ordinal.

    ``max_depth`` keeps entries at most that many levels below the root; ``kinds``
    is 'both', 'dir' or 'file' (files are then listed at every depth). is_last is
    decided among the listed entries.
    """
    rs = _root_segments(root)
    k = len(rs)
    segs = P.segments(F.col("path"))
    below = F.slice(segs, k + 1, 1 << 20)
    prefix_ok = F.size(segs) > k
    for i, s in enumerate(rs, start=1):
        prefix_ok = prefix_ok & (F.element_at(segs, i) == F.lit(s))
    listed = inventory.select("path", "kind", below.alias("_below")).where(prefix_ok).where(~P.any_hidden(F.col("_below")))
    listed = listed.withColumn("depth", F.size("_below").cast("int"))
    if max_depth is not None:
        listed = listed.where(F.col("depth") <= max_depth)
    if kinds in ("dir", "file"):
        listed = listed.where(F.col("kind") == kinds)
    elif kinds != "both":
        raise ValueError(f"kinds must be 'both', 'dir' or 'file', got {kinds!r}")
    listed = listed.withColumn("parent", P.parent_path(F.col("path"))).withColumn("_name", F.element_at("_below", -1))
    last_names = listed.groupBy(F.col("parent").alias("_p")).agg(F.max("_name").alias("_last"))
    flagged = salted_join(listed, last_names, "parent", "_p", "left").withColumn(
        "is_last", F.col("_name") == F.col("_last")
    )
    ordered = with_ordinal(flagged, [F.col("_below")], name="ordinal")
    return ordered.select("path", "kind", "parent", "depth", "is_last", "ordinal")


def _area_prefix_counts(inventory: DataFrame, roots: DataFrame, root_col: str) -> DataFrame:
    """Visible entries strictly below each root, counted by kind, grouped by root.

    Each path is matched to a root of each distinct root depth by its prefix of
    that many segments (equi-join on the prefix), so no ancestor list is expanded
    beyond the handful of depths the roots use.
    """
    depths = sorted({int(r[0]) for r in roots.select(F.size(P.segments(F.col(root_col)))).distinct().collect()})
    root_keys = sized_broadcast(roots.select(F.col(root_col).alias("_rk")).distinct())
    segs = P.segments(F.col("path"))
    parts = []
    for k in depths:
        sub = inventory.select(
            "kind",
            P.join_segments(F.slice(segs, 1, k)).alias("_root"),
            F.slice(segs, k + 1, 1 << 20).alias("_below"),
        ).where((F.size(segs) > k) & ~P.any_hidden(F.col("_below")))
        sub = sub.join(root_keys, sub["_root"] == root_keys["_rk"], "left_semi")
        parts.append(sub.select("kind", "_root"))
    if not parts:
        return None
    allparts = parts[0]
    for p in parts[1:]:
        allparts = allparts.unionByName(p)
    return allparts.groupBy("_root").agg(
        F.count_if(F.col("kind") == "dir").alias("directories"),
        F.count_if(F.col("kind") == "file").alias("files"),
    )


def tree_counts(inventory: DataFrame, roots: DataFrame, root_col: str = "root") -> DataFrame:
    """Visible directories and files strictly below each root (no depth limit);
    roots with nothing below them show zeros."""
    norm_roots = roots.select(P.join_segments(P.segments(F.col(root_col))).alias("root")).distinct()
    counts = _area_prefix_counts(inventory, norm_roots, "root")
    if counts is None:
        return norm_roots.select("root", F.lit(0).cast("long").alias("directories"), F.lit(0).cast("long").alias("files"))
    return norm_roots.join(counts, norm_roots["root"] == counts["_root"], "left").select(
        "root",
        F.coalesce("directories", F.lit(0)).cast("long").alias("directories"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    )


def team_roots(teams: DataFrame) -> DataFrame:
    return teams.select(P.team_root(F.col("division"), F.col("team")).alias("root"), "team", "group_name")


def tree_totals(inventory: DataFrame, root: str) -> DataFrame:
    """Visible directories and files strictly below one root."""
    spark = inventory.sparkSession
    return tree_counts(inventory, spark.createDataFrame([(root,)], "root string"))


def directory_size_rollup(inventory: DataFrame) -> DataFrame:
    """For every directory: files anywhere below it, their total bytes, and the
    greatest depth of any entry below it.

    Each entry contributes to each of its ancestors (a path has only a few), and
    the sums are partial-aggregated before the shuffle, so a directory holding
    a third of the lake is no skew.
    """
    segs = P.segments(F.col("path"))
    n = F.size(segs)
    contrib = inventory.select(
        "kind", "size_bytes", n.alias("_n"),
        F.explode(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))).alias("_k"),
        segs.alias("_segs"),
    ).where(F.col("_k") < F.col("_n"))
    contrib = contrib.select(
        P.join_segments(F.slice("_segs", 1, F.col("_k"))).alias("_anc"),
        (F.col("_n") - F.col("_k")).alias("_below"),
        "kind", "size_bytes",
    )
    agg = contrib.groupBy("_anc").agg(
        F.count_if(F.col("kind") == "file").alias("files"),
        F.sum(F.when(F.col("kind") == "file", F.col("size_bytes"))).alias("total_bytes"),
        F.max("_below").alias("max_depth_below"),
    )
    dirs = inventory.where(F.col("kind") == "dir").select("path")
    return dirs.join(agg, dirs["path"] == agg["_anc"], "left").select(
        "path",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce("max_depth_below", F.lit(0)).cast("int").alias("max_depth_below"),
    )


def team_area(inventory: DataFrame, teams: DataFrame, include_root: bool = False) -> DataFrame:
    """Inventory entries with the team whose '/lake/<division>/<team>' lies above them
    (or is them, with ``include_root``). Teams are a broadcast dimension."""
    area = P.team_area_key(F.col("path"))
    if not include_root:
        area = F.when(P.strictly_below_team_area(F.col("path")), area)
    roots = sized_broadcast(team_roots(teams).select(
        F.col("root").alias("_area"), "team", F.col("group_name").alias("team_group")
    ))
    return inventory.withColumn("_area", area).join(roots, "_area", "left").drop("_area")


def orphaned_paths(inventory: DataFrame, memberships: DataFrame, teams: DataFrame, extra_owners: Sequence[str] = ("root",)) -> DataFrame:
    """Entries whose owner is missing or unknown, or whose group is not their team's.

    Reasons, first that applies: 'no owner', 'unknown owner', 'foreign group'.
    Entries outside every team area are checked for owner only.
    """
    spark = inventory.sparkSession
    known = memberships.select(F.col("user_name").alias("_known")).unionByName(
        spark.createDataFrame([(o,) for o in extra_owners], "_known string")
    ).distinct().withColumn("_is_known", F.lit(True))
    tagged = team_area(inventory, teams, include_root=True)
    joined = lookup_join(tagged, known, "owner", "_known", scanned=inventory)
    reason = (
        F.when(F.col("owner").isNull(), "no owner")
        .when(F.col("_is_known").isNull(), "unknown owner")
        .when(F.col("team").isNotNull() & ~F.col("group_name").eqNullSafe(F.col("team_group")), "foreign group")
    )
    return joined.select("path", "owner", "group_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def largest_files_per_team(inventory: DataFrame, teams: DataFrame, k: int = 10) -> DataFrame:
    """The k largest files of each team's area (ties by path, binary order).

    The ``row_number() <= k`` filter lets Spark keep only the best k per team in
    each task before the shuffle, so a team with most of the lake is no skew.
    """
    files = team_area(inventory, teams).where(
        F.col("team").isNotNull() & (F.col("kind") == "file") & F.col("size_bytes").isNotNull()
    )
    w = Window.partitionBy("team").orderBy(F.col("size_bytes").desc(), F.col("path").asc())
    return files.select("team", "path", "size_bytes", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k
    ).select("team", F.col("rank").cast("int").alias("rank"), "path", "size_bytes")


def file_size_quantiles(inventory: DataFrame, teams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of file sizes in each team's area (mergeable
    quantile sketches, rank error about 1/accuracy of the count); n_files is exact."""
    files = team_area(inventory, teams).where(
        F.col("team").isNotNull() & (F.col("kind") == "file") & F.col("size_bytes").isNotNull()
    )
    q = files.groupBy("team").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    all_teams = teams.select("team").distinct()
    return all_teams.join(q, "team", "left").select(
        "team",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def stale_directories(inventory: DataFrame, teams: DataFrame, cutoff) -> DataFrame:
    """Directories in team areas whose whole subtree (the directory included) was
    last modified before ``cutoff``: candidates for archiving.

    Columns: team, path, newest_modified, files, total_bytes. Like the size
    rollup, each entry contributes to its ancestors with partial aggregation, so
    a directory holding most of the lake is no skew.
    """
    from lakeops.functions.times import ntz_lit

    segs = P.segments(F.col("path"))
    n = F.size(segs)
    contrib = inventory.select(
        "kind", "size_bytes", "modified_at", n.alias("_n"), segs.alias("_segs"),
        F.explode(F.sequence(F.lit(1), n)).alias("_k"),
    ).select(
        P.join_segments(F.slice("_segs", 1, F.col("_k"))).alias("_anc"),
        (F.col("_k") < F.col("_n")).alias("_below"),
        "kind", "size_bytes", "modified_at",
    )
    agg = contrib.groupBy("_anc").agg(
        F.max("modified_at").alias("newest_modified"),
        F.count_if(F.col("_below") & (F.col("kind") == "file")).alias("files"),
        F.sum(F.when(F.col("_below") & (F.col("kind") == "file"), F.col("size_bytes"))).alias("total_bytes"),
    )
    dirs = team_area(inventory.where(F.col("kind") == "dir"), teams, include_root=True).where(F.col("team").isNotNull())
    return (
        dirs.select("team", "path")
        .join(agg, F.col("path") == F.col("_anc"))
        .where(F.col("newest_modified") < ntz_lit(cutoff))
        .select("team", "path", "newest_modified", "files", F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"))
    )


def storage_growth(inventory: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team and month of last modification: files and bytes, the running
    total of bytes and the change from the team's previous month with files.

    Aggregated per (team, month) first, so the window over a team's months sees
    one row per month whatever the team's size.
    """
    files = team_area(inventory, teams).where(
        F.col("team").isNotNull() & (F.col("kind") == "file") & F.col("size_bytes").isNotNull()
    )
    monthly = files.groupBy("team", F.trunc(F.to_date("modified_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    by_team = Window.partitionBy("team").orderBy("month")
    return monthly.select(
        "team", "month", "files", "bytes",
        F.sum("bytes").over(by_team.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_bytes"),
        (F.col("bytes") - F.lag("bytes").over(by_team)).alias("change_bytes"),
    )


def permission_repairs(inventory: DataFrame, teams: DataFrame) -> DataFrame:
    """Entries whose owner, group or mode departs from what their area prescribes.

    A division's directory belongs to root and the division's group with mode 2775. A team's
    area, its root and everything below, belongs to the team's account and group, with mode
    2770 for directories and 0660 for files. new_owner, new_group and new_mode hold what must be
    set, and are NULL where the entry is right. Modes compare as octal numbers; a missing or
    unreadable one departs. Nothing is prescribed outside these areas.
    """
    divisions = teams.select(
        F.concat(F.lit("/lake/"), "division").alias("area"), F.lit("root").alias("owner_due"),
        F.concat(F.lit("grp_"), "division").alias("group_due"), F.lit("2775").alias("area_mode"),
    ).distinct()
    areas = teams.select(
        P.team_root(F.col("division"), F.col("team")).alias("area"), F.col("account").alias("owner_due"),
        F.col("group_name").alias("group_due"), F.lit(None).cast("string").alias("area_mode"),
    )
    # '/lake/<division>/<team>' at or below a team's root; only a division's own path ends before the team.
    entries = inventory.select("path", "kind", "owner", "group_name", "mode", F.substring_index("path", "/", 4).alias("_area"))
    due = lookup_join(entries, divisions.unionByName(areas), "_area", "area", "inner").withColumn(
        "mode_due", F.coalesce("area_mode", F.when(F.col("kind") == "dir", "2770").otherwise("0660"))
    )

    def differs(column: str, wanted: str):
        return ~F.col(column).eqNullSafe(F.col(wanted))

    octal_differs = ~F.ltrim("mode", F.lit("0")).eqNullSafe(F.ltrim("mode_due", F.lit("0")))
    return due.select(
        "path",
        F.when(differs("owner", "owner_due"), F.col("owner_due")).alias("new_owner"),
        F.when(differs("group_name", "group_due"), F.col("group_due")).alias("new_group"),
        F.when(octal_differs, F.col("mode_due")).alias("new_mode"),
    ).where("new_owner is not null or new_group is not null or new_mode is not null")
