"""Archive expansion, code extraction, scripts and XML probes on hand-made ZIPs."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from lakeops.operators import archives as code
from lakeops.sources import archives as zips

T0 = dt.datetime(2024, 5, 1, 12, 0)


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def frame(spark, items):
    return spark.createDataFrame([(p, bytearray(b), T0) for p, b in items], "path string, content binary, modified_at timestamp_ntz")


# Made-up project archives for the test: code members out of name order, a BOM at
# the start and in the middle, invalid UTF-8, an empty block, a namespaced XML
# member, a member that is not XML, an archive without code and a corrupt one.
GOOD = make_zip([
    ("Zeta/code.sas", b"\xef\xbb\xbf  data a; run;\n\n"),
    ("Alpha/code.sas", "proc print;\ufeff run;".encode() + b"\xff\n"),
    ("Beta/Code.SAS", b"not a block"),
    ("Empty/code.sas", b" \r\n\t "),
    ("project.xml", b'<p:Project xmlns:p="urn:x"><p:Name>  </p:Name><p:Title> Flow one </p:Title></p:Project>'),
    ("Code/layout_1.xml", b"<broken"),
    ("CodeNotes_1.txt", b"plain notes"),
])
NO_CODE = make_zip([("project.xml", b"<a><b>x</b></a>")])
CORRUPT = GOOD[: len(GOOD) // 2]


def test_members_keep_stored_order_and_corrupt_archive_is_quarantined(spark):
    df = frame(spark, [("/p/flow.egp", GOOD), ("/p/none.egp", NO_CODE), ("/p/bad.egp", CORRUPT)])
    members = zips.archive_members(df).collect()
    names = [r.member_name for r in sorted(members, key=lambda r: (r.path, r.position)) if r.path == "/p/flow.egp"]
    assert names[:2] == ["Zeta/code.sas", "Alpha/code.sas"]
    assert {r.path for r in members} == {"/p/flow.egp", "/p/none.egp"}
    bad = zips.corrupt_archives(df).collect()
    assert [r.path for r in bad] == ["/p/bad.egp"] and bad[0].size_bytes == len(CORRUPT) and bad[0].reason


def test_blocks_are_cleaned_and_numbered_in_archive_order(spark):
    df = frame(spark, [("/p/flow.egp", GOOD)])
    blocks = sorted(code.extract_code_blocks(df).collect(), key=lambda r: r.block_no)
    assert [b.member_name for b in blocks] == ["Zeta/code.sas", "Alpha/code.sas", "Empty/code.sas"]
    assert blocks[0].code == "data a; run;"
    assert blocks[1].code == "proc print; run;\ufffd"
    assert blocks[2].code == ""


def test_script_assembly(spark):
    df = frame(spark, [("/p/flow.v2.egp", GOOD), ("/p/none.egp", NO_CODE), ("/p/bad.egp", CORRUPT)])
    scripts = {r.path: r for r in code.assemble_scripts(df).collect()}
    assert set(scripts) == {"/p/flow.v2.egp", "/p/none.egp"}
    s = scripts["/p/flow.v2.egp"]
    assert s.script_name == "flow.v2.sas" and s.n_blocks == 3
    assert s.script == (
        "/* --- SAS Code Block 1 --- */\ndata a; run;\n\n"
        "/* --- SAS Code Block 2 --- */\nproc print; run;\ufffd\n\n"
        "/* --- SAS Code Block 3 --- */\n\n\n"
    )
    assert scripts["/p/none.egp"].script == "" and scripts["/p/none.egp"].n_blocks == 0


def test_xml_probe_takes_first_element_with_text(spark):
    df = frame(spark, [("/p/flow.egp", GOOD)])
    rows = {r.member_name: r for r in code.inspect_xml_members(df).collect()}
    assert set(rows) == {"project.xml"}
    assert rows["project.xml"].tag == "{urn:x}Title" and rows["project.xml"].sample == "Flow one"


def test_archive_files_are_expanded_member_by_member(spark, tmp_path):
    for name, content in {"good one.egp": GOOD, "no_code.egp": NO_CODE, "corrupt.egp": CORRUPT}.items():
        (tmp_path / name).write_bytes(content)
    whole = zips.expand_archives(zips.read_archive_files(spark, str(tmp_path)))
    parts = zips.expand_archive_files(spark, str(tmp_path))
    assert parts.schema == whole.schema and sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    some = zips.expand_archive_files(spark, str(tmp_path), name_filter=r"code\.sas$").where("is_member").collect()
    assert len(some) == 3


def test_copied_code_ignores_case_spaces_and_numbers(spark):
    def lines(*names):
        return "\n".join(f"run {n};" for n in names)

    # Made-up projects: each shares lines a to g with an older one, in other clothes.
    first = lines(*"abcdefg")
    items = [
        ("b.egp", [("code.sas", first)], 1),
        ("a.egp", [("code.sas", "x;\n" + first.upper().replace(" ", " \t") + "\n\n  \ny;")], 2),
        ("c.egp", [("1/code.sas", lines(*"abcd") + "\n"), ("2/code.sas", lines(*"efg"))], 3),  # four and three lines: no passage
        ("d.egp", [("code.sas", "z 12;\n" + lines(*"cdefg") + "\nz 3;\n" * 9)], 4),
        ("e.egp", [("code.sas", "z 7;\n" * 6)], 5),
        ("f.egp", [("notes.txt", "a")], 6),
    ]
    rows = [(path, bytearray(make_zip(members)), T0 + dt.timedelta(days=day)) for path, members, day in items] + [("g.egp", bytearray(CORRUPT), T0)]
    found = code.copied_code(spark.createDataFrame(rows, "path string, content binary, modified_at timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == {
        ("b.egp", 7, 0, None), ("a.egp", 9, 7, "b.egp"), ("c.egp", 7, 0, None), ("d.egp", 15, 5, "b.egp"),
        ("e.egp", 6, 6, "d.egp"), ("f.egp", 0, 0, None),
    }
