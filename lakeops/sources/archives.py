"""ZIP project archives as rows: read them as binary files and expand their members.

Expansion runs inside tasks with Python's ``zipfile`` (there is no built-in
Spark reader for ZIP members). Each archive is handled by the task that holds
its row, so an archive must fit in a task's memory; the member-name filter is
applied before decompressing, so unwanted members cost nothing. An archive that
does not open yields one status row with the error text instead of failing the
job. Archives of any size are expanded from their files (``expand_archive_files``): a first
pass reads only the lists of members, a second one each member's own bytes.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.session import work_root

EXPANDED_SCHEMA = (
    "path string, position int, member_name string, content binary, size long, "
    "is_member boolean, error string"
)


def read_archive_files(spark: SparkSession, folder: str, glob: str = "*.egp") -> DataFrame:
    """Archives stored as files: (path, content, modified_at) via the binaryFile source."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    )


# Unpacked bytes that a task gathers before it passes them on.
YIELD_BYTES = 32_000_000


def _name_matcher(name_filter):
    if name_filter is None:
        return None
    if callable(name_filter):
        return name_filter
    pattern = re.compile(name_filter)
    return lambda name: pattern.search(name) is not None


def _expand(path: str, blob: bytes, match) -> Iterator[tuple]:
    """Rows of EXPANDED_SCHEMA of one archive, one member at a time."""
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as archive:
            members = archive.infolist()
            yield path, None, None, None, len(members), False, None
            for position, member in enumerate(members, start=1):
                if match is not None and not match(member.filename):
                    continue
                try:
                    content = archive.read(member)
                except Exception as exc:  # the other members are still good
                    yield path, position, member.filename, None, None, False, f"{type(exc).__name__}: {exc}"
                else:
                    yield path, position, member.filename, content, len(content), True, None
    except Exception as exc:  # a corrupt archive is reported, not fatal
        yield path, None, None, None, None, False, f"{type(exc).__name__}: {exc}"


def _expand_batches(batches, name_filter):
    match, columns = _name_matcher(name_filter), [part.split()[0] for part in EXPANDED_SCHEMA.split(", ")]
    for batch in batches:
        rows, held = [], 0
        for path, blob in zip(batch["path"], batch["content"], strict=True):
            for row in _expand(path, bytes(blob), match):
                rows.append(row)
                held += len(row[3] or b"")
                if held > YIELD_BYTES:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def expand_archives(archives: DataFrame, name_filter=None) -> DataFrame:
    """Member rows, one status row per archive and one row per unreadable member.

    Member rows: is_member true, position (1-based, stored order), member_name,
    content and size. Status rows: is_member false, size = number of members
    (NULL when the archive does not open) and error (NULL when it opens). An unreadable
    member has is_member false, its position, name and error; the rest of its archive is kept.
    ``name_filter`` is a regular expression or a predicate on member names;
    positions are unchanged by it.
    """
    src = archives.select("path", "content")
    return src.mapInPandas(lambda it: _expand_batches(it, name_filter), EXPANDED_SCHEMA)


def _open_archive(path: str) -> zipfile.ZipFile:
    """An archive file of any store that pyarrow reaches; only the bytes asked for are read."""
    store, name = fs.FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", path), safe=":/@"))
    return zipfile.ZipFile(store.open_input_file(name))


def _list_members(batches):
    """A status row for each archive file and a row without content for each member."""
    for batch in batches:
        rows = []
        for path in batch["path"]:
            try:
                with _open_archive(path) as archive:
                    members = archive.infolist()
                rows.append((path, None, None, len(members), None))
                rows += [(path, i, m.filename, m.file_size, None) for i, m in enumerate(members, start=1)]
            except Exception as exc:  # a corrupt archive is reported, not fatal
                rows.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=_LISTED, dtype=object)


def _read_members(batches):
    for batch in batches:
        for path, group in batch.groupby("path", sort=False):
            with _open_archive(path) as archive:
                members = archive.infolist()
                for position, name in zip(group["position"], group["member_name"], strict=True):
                    try:
                        content = archive.read(members[position - 1])
                        row = (path, position, name, content, len(content), True, None)
                    except Exception as exc:  # the other members are still good
                        row = (path, position, name, None, None, False, f"{type(exc).__name__}: {exc}")
                    yield pd.DataFrame([row], columns=[part.split()[0] for part in EXPANDED_SCHEMA.split(", ")], dtype=object)


_LISTED = ["path", "position", "member_name", "size", "error"]


def expand_archive_files(spark: SparkSession, folder: str, glob: str = "*.egp", name_filter: str | None = None) -> DataFrame:
    """The rows of ``expand_archives`` for archive files, whatever their size.

    Members are dealt to tasks one by one and only their own bytes are read, so a task needs memory for
    one member, not for an archive. ``name_filter`` is a regular expression on member names.
    """
    work_root(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    listed = files.select("path").mapInPandas(_list_members, "path string, position int, member_name string, size long, error string").checkpoint()
    none = F.lit(None).cast("binary").alias("content")
    status = listed.where("position is null").select("path", "position", "member_name", none, "size", F.lit(False).alias("is_member"), "error")
    members = listed.where("position is not null")
    if name_filter is not None:
        members = members.where(F.col("member_name").rlike(name_filter))
    dealt = members.select("path", "position", "member_name").repartition("path", "position")
    return status.union(dealt.mapInPandas(_read_members, EXPANDED_SCHEMA))


def archive_members(archives: DataFrame, name_filter=None) -> DataFrame:
    """One row per member of every archive that opens: path, position, member_name,
    content, size."""
    return expand_archives(archives, name_filter).where("is_member").select(
        "path", "position", "member_name", "content", "size"
    )


def archive_status(archives: DataFrame, name_filter=None) -> DataFrame:
    """One row per archive: path, opened, n_members, error."""
    return expand_archives(archives, name_filter).where(~F.col("is_member") & F.col("position").isNull()).select(
        "path", F.col("error").isNull().alias("opened"), F.col("size").alias("n_members"), "error"
    )


def unreadable_members(archives: DataFrame, name_filter=None) -> DataFrame:
    """Members that cannot be read in archives that open: path, position, member_name, reason."""
    return expand_archives(archives, name_filter).where(~F.col("is_member") & F.col("position").isNotNull()).select(
        "path", "position", "member_name", F.col("error").alias("reason")
    )


def corrupt_archives(archives: DataFrame) -> DataFrame:
    """Archives that cannot be opened: path, size_bytes, modified_at, reason."""
    status = expand_archives(archives, lambda _name: False).where(
        ~F.col("is_member") & F.col("error").isNotNull()
    ).select(F.col("path").alias("_p"), F.col("error").alias("reason"))
    meta = archives.select("path", F.length("content").cast("long").alias("size_bytes"), "modified_at")
    return meta.join(status, meta["path"] == status["_p"]).select("path", "size_bytes", "modified_at", "reason")
