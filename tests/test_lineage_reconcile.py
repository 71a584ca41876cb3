"""Datasets found in made-up code, and two copies of a table compared."""

from __future__ import annotations

import pytest

from lakeops.operators.lineage import dataset_lineage

CODE = """* don't read: set not.this; /* data nor.this; */
data Work.A b(keep=(x y)) / view=b;
  set src.Ledger(where=(amount > (1 + 2))) src.old end=last;
run;
data _null_; merge a &lib..extra; title 'from quoted.text'; run;
proc sort data=a out=sorted; by x; run;
proc sql;
  create table out.total as select * from sorted s join (select * from src.ledger) l on s.x = l.x;
  delete from out.total where x = 1;
  select s.x from src.one s, src.two as t, src.three where s.x in (1, 2) order by x, y;
quit;
"""


def test_reads_and_writes_of_each_dataset(spark):
    blocks = spark.createDataFrame([("p", CODE), ("empty", ""), ("none", None)], "path string, code string")
    found = {(r.path, r.dataset, r.reads, r.writes) for r in dataset_lineage(blocks).collect()}
    assert found == {
        ("p", "work.a", 2, 1), ("p", "work.b", 0, 1), ("p", "src.ledger", 2, 0), ("p", "src.old", 1, 0),
        ("p", "src.one", 1, 0), ("p", "src.two", 1, 0), ("p", "src.three", 1, 0), ("p", "&lib..extra", 1, 0), ("p", "work.sorted", 1, 1), ("p", "out.total", 0, 2),
    }
