"""Path expressions for '/'-separated absolute paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segments(path: Column) -> Column:
    """Path split on '/', empty parts dropped."""
    return F.filter(F.split(path, "/"), lambda s: s != F.lit(""))


def parent_path(path: Column) -> Column:
    """Path minus its last segment; NULL for a top-level entry such as '/lake'."""
    parent = F.regexp_extract(path, r"(?s)^(.*)/[^/]*\z", 1)
    return F.when(parent == "", F.lit(None).cast("string")).otherwise(parent)


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def any_hidden(segs: Column) -> Column:
    """True when any segment of the array starts with '.'."""
    return F.exists(segs, lambda s: s.startswith("."))


def join_segments(segs: Column) -> Column:
    """Absolute path text of a segment array."""
    return F.concat(F.lit("/"), F.array_join(segs, "/"))


def team_area_key(path: Column) -> Column:
    """'/lake/<division>/<team>' of a path at or below a team root, else NULL."""
    segs = segments(path)
    return F.when(
        (F.size(segs) >= 3) & (F.element_at(segs, 1) == "lake"),
        join_segments(F.slice(segs, 1, 3)),
    )


def strictly_below_team_area(path: Column) -> Column:
    """True when the path lies strictly below some '/lake/<division>/<team>'."""
    segs = segments(path)
    return (F.size(segs) >= 4) & (F.element_at(segs, 1) == "lake")


def team_root(division: Column, team: Column) -> Column:
    return F.concat(F.lit("/lake/"), division, F.lit("/"), team)
