"""Datasets that archived SAS code reads and writes.

Names are found where SAS expects them: in DATA, SET, MERGE and MODIFY statements, in DATA= and
OUT= options, and after CREATE TABLE, INSERT INTO, DELETE FROM, FROM and JOIN in SQL. Comments
and quoted text are left out first. Names made by macro variables are given as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block comments, comment statements and quoted text, whichever starts first.
_NOT_CODE = r"""(?s)/\*.*?\*/|(?:(?<=;)|\A)\s*%?\*[^;]*;|'[^']*'|"[^"]*\""""
_NAME = r"([a-z_&][\w.&]*)"
# Levels of nested parentheses that a dataset's own options may have.
_OPTION_DEPTH = 5
# Names with a special meaning: no dataset, and the latest one.
_NOT_DATASETS = ("_null_", "_last_")


def _found(code: Column, *patterns: str) -> list[Column]:
    return [F.regexp_extract_all(code, F.lit(p), F.lit(1)) for p in patterns]


def _listed(code: Column, statement: str) -> Column:
    """All names in the lists that follow ``statement``, options such as END=last left out."""
    lists = F.regexp_extract_all(code, F.lit(rf"(?:^|;)\s*(?:{statement})\s([^;/]*)"), F.lit(1))
    plain = F.regexp_replace(F.array_join(lists, " "), r"\w+\s*=\s*\S+", " ")
    return F.regexp_extract_all(plain, F.lit(_NAME), F.lit(1))


def _selected(sql: Column) -> Column:
    """All names after FROM and JOIN, also those listed with commas, without their aliases."""
    name = _NAME.strip("()")
    lists = F.regexp_extract_all(
        sql, F.lit(rf"(?<!\bdelete\s)\b(?:from|join)\s+((?:{name}(?:\s+(?:as\s+)?\w+)?\s*,\s*)*{name})"), F.lit(1)
    )
    return F.transform(F.flatten(F.transform(lists, lambda x: F.split(x, ","))), lambda x: F.regexp_extract(x, _NAME, 1))


def dataset_lineage(blocks: DataFrame) -> DataFrame:
    """``path``, ``dataset``, and how often the archive's code ``reads`` and ``writes`` it.

    ``blocks`` are code blocks (path, code). A dataset that is read and never written comes from
    outside the project. Names are in lower case; those without a library are in ``work``.
    """
    code = F.lower(F.regexp_replace("code", _NOT_CODE, " "))
    steps = F.col("sql")
    for _ in range(_OPTION_DEPTH):
        steps = F.regexp_replace(steps, r"\([^()]*\)", " ")
    texts = blocks.select("path", code.alias("sql")).select("path", "sql", steps.alias("steps"))
    sql, steps = F.col("sql"), F.col("steps")
    reads = F.concat(
        _listed(steps, "set|merge|modify"),
        *_found(steps, rf"\bdata\s*=\s*{_NAME}"),
        _selected(sql),
    )
    writes = F.concat(
        _listed(steps, "data"),
        *_found(steps, rf"\bout\s*=\s*{_NAME}"),
        *_found(sql, rf"\b(?:create\s+(?:table|view)|insert\s+into|delete\s+from)\s+{_NAME}"),
    )
    used = texts.select("path", F.explode(F.concat(
        F.transform(reads, lambda n: F.struct(n.alias("name"), F.lit(1).alias("read"))),
        F.transform(writes, lambda n: F.struct(n.alias("name"), F.lit(0).alias("read"))),
    )).alias("use")).where(~F.col("use.name").isin(*_NOT_DATASETS))
    name = F.when(F.contains("use.name", F.lit(".")), F.col("use.name")).otherwise(F.concat(F.lit("work."), "use.name"))
    return used.groupBy("path", name.alias("dataset")).agg(
        F.sum("use.read").alias("reads"), F.sum(1 - F.col("use.read")).alias("writes")
    )
