"""Archive jobs on a made-up archive with one damaged member."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from lakeops.operators import archives as code
from lakeops.sources import archives as zips


def damaged_archive() -> bytes:
    """Two good code members around one whose stored bytes no longer fit their checksum."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("One/code.sas", "data one; run;")
        archive.writestr("Two/code.sas", "data spoiled; run;")
        archive.writestr("Three/code.sas", "data three; run;")
    return buffer.getvalue().replace(b"spoiled", b"SPOILED")


def test_one_damaged_member_leaves_the_others(spark):
    rows = [("/p/part.egp", bytearray(damaged_archive()), dt.datetime(2024, 5, 1))]
    archives = spark.createDataFrame(rows, "path string, content binary, modified_at timestamp_ntz")
    members = {(r.position, r.member_name) for r in zips.archive_members(archives).collect()}
    assert members == {(1, "One/code.sas"), (3, "Three/code.sas")}
    bad = zips.unreadable_members(archives).collect()
    assert [(r.path, r.position, r.member_name) for r in bad] == [("/p/part.egp", 2, "Two/code.sas")] and "CRC" in bad[0].reason
    assert zips.corrupt_archives(archives).count() == 0
    status = zips.archive_status(archives).collect()
    assert [(r.opened, r.n_members) for r in status] == [(True, 3)]
    script = code.assemble_scripts(archives).first()
    assert script.n_blocks == 2 and "data one; run;" in script.script and "data three; run;" in script.script


def test_export_follows_archives_that_break_or_are_repaired(spark):
    from lakeops.plans.archive_export import export_changed_archives
    from lakeops.session import scratch_database

    good, broken = bytearray(damaged_archive()), bytearray(b"made up: not an archive")
    scripts, quarantine = (f"{scratch_database(spark, 'export')}.{t}" for t in ("scripts", "quarantine"))
    for day, (one, two) in enumerate([(good, broken), (broken, good)], start=1):
        rows = [("/p/one.egp", one, dt.datetime(2024, 5, day)), ("/p/two.egp", two, dt.datetime(2024, 5, day))]
        archives = spark.createDataFrame(rows, "path string, content binary, modified_at timestamp_ntz")
        assert export_changed_archives(spark, archives, scripts, quarantine) == 2
        intact = "/p/one.egp" if day == 1 else "/p/two.egp"
        assert [r.path for r in spark.table(scripts).collect()] == [intact]
        assert [r.path for r in spark.table(quarantine).collect()] == [({"/p/one.egp", "/p/two.egp"} - {intact}).pop()]


def test_each_script_is_a_file_of_its_own_name(spark):
    from pathlib import Path

    from lakeops.session import new_work_dir

    scripts = spark.createDataFrame(
        [("/a/job.egp", "job.sas", "one;\r\ntwo; é"), ("/b/job.egp", "job.sas", ""), ("/b/x y.egp", "x y.sas", "three;\n\n")],
        "path string, script_name string, script string",
    )
    out = new_work_dir(spark, "script_files")
    code.write_script_files(scripts, out)
    files = [f for f in Path(out.removeprefix("file:")).rglob("*") if f.is_file()]
    assert sorted((f.name, f.read_bytes().decode()) for f in files) == [
        ("job.sas", ""), ("job.sas", "one;\r\ntwo; é"), ("x y.sas", "three;\n\n")
    ]


def test_recovery_names_what_is_lost(spark):
    from lakeops.plans.archive_export import recover_damaged_archives
    from lakeops.session import scratch_database

    rows = [("/p/part.egp", bytearray(damaged_archive())), ("/p/bad.egp", bytearray(b"made up: not an archive"))]
    quarantine = f"{scratch_database(spark, 'recovery')}.quarantine"
    found = recover_damaged_archives(spark, spark.createDataFrame(rows, "path string, content binary"), quarantine).collect()
    header = "/* --- SAS Code Block {} --- */\n"
    script = f"{header.format(1)}data one; run;\n\n{header.format(2)}data three; run;\n\n"
    assert [tuple(r) for r in found] == [("/p/part.egp", script, 2, 1, "Two/code.sas")]
    lost = {(r.path, r.member_name) for r in spark.table(quarantine).where("reason is not null").collect()}
    assert lost == {("/p/part.egp", "Two/code.sas"), ("/p/bad.egp", None)}
