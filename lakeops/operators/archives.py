"""Code extraction from project archives: code blocks, combined scripts, XML probes.

Code members are those whose name ends with 'code.sas' (case-sensitive), taken
in the archive's stored member order. A block is the member's bytes decoded as
UTF-8 with invalid sequences replaced by U+FFFD (kept), every U+FEFF removed,
and outer white space stripped; decoding and cleaning run JVM-side. A script
concatenates, for i = 1..k, a numbered header comment, a newline, block i and
two newlines.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeops.functions.dims import lookup_join
from lakeops.functions.paths import base_name
from lakeops.functions.text import clean_code_text, single_spaces, strip_space
from lakeops.session import work_root
from lakeops.sources.archives import expand_archives

CODE_SUFFIX = "code.sas"
BLOCK_HEADER = "/* --- SAS Code Block %d --- */"


def extract_code_blocks(archives: DataFrame, suffix: str = CODE_SUFFIX) -> DataFrame:
    """Cleaned code blocks numbered 1.. per archive in stored member order.

    Columns: path, block_no, member_name, code. Only matching members are
    decompressed. Numbering is a window per archive (an archive's members).
    """
    members = expand_archives(archives, lambda name: name.endswith(suffix)).where("is_member")
    w = Window.partitionBy("path").orderBy("position")
    return members.select(
        "path",
        F.row_number().over(w).cast("int").alias("block_no"),
        "member_name",
        clean_code_text(F.col("content")).alias("code"),
    )


def script_name_of(path) -> F.Column:
    """Base name of an archive path with its last extension replaced by '.sas'."""
    name = base_name(path)
    return F.concat(F.regexp_replace(name, r"(?<=.)\.[^.]*$", ""), F.lit(".sas"))


def assemble_scripts(archives: DataFrame, suffix: str = CODE_SUFFIX) -> DataFrame:
    """One script per archive that opens: path, script_name, script, n_blocks.

    Status rows (one per archive) and block rows are aggregated together per
    archive, so an archive without code still yields an empty script, and no
    join is needed. Each group holds one archive's blocks.
    """
    expanded = expand_archives(archives, lambda name: name.endswith(suffix))
    opened = expanded.where(F.col("error").isNull())
    rows = opened.select(
        "path",
        F.when(F.col("is_member"), F.struct(F.col("position").alias("pos"), clean_code_text(F.col("content")).alias("code"))).alias("_blk"),
    )
    per_archive = rows.groupBy("path").agg(F.array_sort(F.collect_list("_blk")).alias("_blocks"))
    return per_archive.select(
        "path",
        script_name_of(F.col("path")).alias("script_name"),
        _script("_blocks").alias("script"),
        F.size("_blocks").cast("int").alias("n_blocks"),
    )


def _script(blocks: str) -> F.Column:
    """The blocks of an array of (pos, code), each under its numbered header."""
    numbered = F.transform(
        F.col(blocks),
        lambda b, i: F.concat(F.format_string(BLOCK_HEADER, i + 1), F.lit("\n"), b["code"], F.lit("\n\n")),
    )
    return F.array_join(numbered, "")


def recover_scripts(expanded: DataFrame) -> DataFrame:
    """What can still be read of each archive that opens, from its expanded code members.

    ``script`` joins the readable blocks, numbered without gaps, and ``n_blocks`` counts them.
    ``n_lost`` counts the members that cannot be read and ``lost_members`` names them in stored
    order, one a line (NULL if there are none).
    """
    at = F.col("position").alias("pos")
    block = F.when(F.col("is_member"), F.struct(at, clean_code_text(F.col("content")).alias("code")))
    lost = F.when(F.col("error").isNotNull(), F.struct(at, F.col("member_name").alias("name")))
    opened = expanded.where("error is null or position is not null")
    per_archive = opened.select("path", block.alias("block"), lost.alias("lost")).groupBy("path").agg(
        F.array_sort(F.collect_list("block")).alias("blocks"), F.array_sort(F.collect_list("lost")).alias("lost")
    )
    return per_archive.select(
        "path", _script("blocks").alias("script"), F.size("blocks").cast("int").alias("n_blocks"),
        F.size("lost").cast("int").alias("n_lost"),
        F.when(F.size("lost") > 0, F.array_join("lost.name", "\n")).alias("lost_members"),
    )


def write_script_files(scripts: DataFrame, out_dir: str) -> None:
    """Write each script as a UTF-8 text file of its own name, exactly as it is.

    Archives in different places may have the same name, so each file lies in a folder
    of its archive: ``out_dir/<first 16 hex digits of the SHA-256 of path>/<script_name>``.
    Tasks write their own files and move them into place when they are complete, so a task
    that runs again replaces them. ``out_dir`` must be a folder that all executors share.
    """

    def write(rows: Iterator[Row]) -> None:
        store, root = fs.FileSystem.from_uri(out_dir)
        for row in rows:
            folder = f"{root}/{hashlib.sha256(row.path.encode()).hexdigest()[:16]}"
            store.create_dir(folder)
            partial = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(partial) as out:
                out.write(row.script.encode())
            store.move(partial, f"{folder}/{row.script_name}")

    scripts.select("path", "script_name", "script").foreachPartition(write)


def _first_text_element(blob: bytes):
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(bytes(blob))
    except Exception:  # not XML: the member is skipped
        return None
    for elem in root.iter():
        text = elem.text
        if text and text.strip():
            return elem.tag, text.strip()[:100]
    return None


@F.pandas_udf(T.StructType([T.StructField("tag", T.StringType()), T.StructField("sample", T.StringType())]))
def _xml_probe(content: pd.Series) -> pd.DataFrame:
    tags, samples = [], []
    for blob in content:
        hit = _first_text_element(blob) if blob is not None else None
        tags.append(hit[0] if hit else None)
        samples.append(hit[1] if hit else None)
    return pd.DataFrame({"tag": tags, "sample": samples})


def _is_xml_candidate(name: str) -> bool:
    return name.endswith(".xml") or "Code" in name


def inspect_xml_members(archives: DataFrame) -> DataFrame:
    """For each XML-like member (name ends with '.xml' or contains 'Code'): the tag
    and first 100 characters of the first element, in document order, whose text
    is non-empty after stripping. Members that do not parse give no row."""
    members = expand_archives(archives, _is_xml_candidate).where("is_member")
    probed = members.select("path", "member_name", _xml_probe(F.col("content")).alias("_x"))
    return probed.where(F.col("_x.tag").isNotNull()).select("path", "member_name", "_x.tag", "_x.sample")


# Successive lines that must be equal for code to count as copied.
PASSAGE_LINES = 5


def copied_code(archives: DataFrame, suffix: str = CODE_SUFFIX) -> DataFrame:
    """How much of each archive's code also stands in an earlier archive: path, n_lines, copied_lines, first_source.

    Lines are compared without regard to case, white space and numbers; blank ones do not count. A
    passage is PASSAGE_LINES successive lines of one block. Only passages that occur in
    several archives are looked up again, so code without copies costs one aggregation.
    """
    work_root(archives.sparkSession)
    expanded = expand_archives(archives, lambda name: name.endswith(suffix))
    opened = expanded.where("position is null and error is null").select("path")
    lines = F.filter(F.transform(F.split(clean_code_text(F.col("content")), "\n"), _comparable), lambda x: x != "")
    blocks = expanded.where("is_member").select("path", "position", lines.alias("lines"))
    age = archives.select("path", F.struct("modified_at", "path").alias("archive"))
    blocks = blocks.join(age, "path").checkpoint()

    starts = F.when(F.size("lines") >= PASSAGE_LINES, F.sequence(F.lit(0), F.size("lines") - PASSAGE_LINES)).otherwise(F.array().cast("array<int>"))
    passage = F.transform(starts, lambda i: F.sha2(F.array_join(F.slice("lines", i + 1, PASSAGE_LINES), "\n"), 256))
    passages = blocks.select("archive", "position", F.posexplode(passage).alias("start", "passage"))
    shared = passages.groupBy(F.col("passage").alias("_passage")).agg(F.min("archive").alias("first"), F.max("archive").alias("last"))
    shared = shared.where("first < last").select("_passage", "first")
    copied = lookup_join(passages, shared, "passage", "_passage", "inner").where("first < archive")
    copied = copied.select("archive.path", "position", "first", F.explode(F.sequence("start", F.col("start") + PASSAGE_LINES - 1)).alias("line"))
    copied = copied.groupBy("path", "position", "line").agg(F.min("first").alias("first"))
    copies = copied.groupBy("path").agg(F.count(F.lit(1)).alias("copied_lines"), F.min("first")["path"].alias("first_source"))
    sizes = blocks.groupBy("path").agg(F.sum(F.size("lines")).alias("n_lines"))
    return opened.join(sizes, "path", "left").join(copies, "path", "left").select(
        "path", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("copied_lines", F.lit(0)).alias("copied_lines"), "first_source"
    )


def _comparable(line: Column) -> Column:
    """A code line without what does not matter: case, white space and numbers."""
    return F.regexp_replace(strip_space(single_spaces(F.lower(line))), "[0-9]+", "0")
