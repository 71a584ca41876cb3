"""Projections, filters, counts, global aggregates and repeatable previews.

These are thin on purpose: Catalyst prunes columns and pushes filters into the
Parquet scan, and global aggregates run as partial plus final hash aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep the given columns, in the given order."""
    return df.select(*cols)


def filter_rows(df: DataFrame, cond: Column | str) -> DataFrame:
    """Keep the rows for which ``cond`` is true; a NULL result drops the row.

    ``cond`` is a Column or SQL text; both forms give the same plan.
    """
    return df.where(F.expr(cond) if isinstance(cond, str) else cond)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


_AGGS = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
}


def global_aggregate(df: DataFrame, measures: Mapping[str, Column] | Mapping[str, str]) -> DataFrame:
    """Ungrouped aggregates in one pass.

    ``measures`` maps output names to aggregate Columns, or maps column names to
    function names ('count', 'sum', 'avg', 'min', 'max'), the latter giving
    outputs named ``<function>_<column>``.
    """
    exprs = []
    for name, m in measures.items():
        if isinstance(m, Column):
            exprs.append(m.alias(name))
        else:
            fn = _AGGS[str(m).lower()]
            exprs.append(fn(F.col(name)).alias(f"{str(m).lower()}_{name}"))
    return df.agg(*exprs)


def preview(df: DataFrame, n: int, order_by: Sequence[Column] | None = None, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given.

    With an order, Spark plans a distributed top-k (each task keeps its best n),
    so the full table is never sorted. ``rank_col`` adds the 1-based rank.
    """
    if not order_by:
        return df.limit(n)
    top = df.orderBy(*order_by).limit(n)
    if rank_col is None:
        return top
    # At most n rows reach this window, so one partition is fine.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select(rank_col, *df.columns)
