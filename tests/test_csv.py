"""Reading CSV files that order their columns differently."""

from __future__ import annotations

import os

import pytest

from creditmart.session import cut_lineage
from creditmart.sources import csv as csv_source
from creditmart.sources.csv import read_csv_lines, read_loan_csv


def test_columns_bind_by_the_header_of_their_own_file(spark, scratch_dir):
    # Deliveries made up for the test: other orders, a column of its own, a quoted line break.
    files = {
        "a.csv": 'id,grade,title\n1,A,"two\nlines"\n2,B,n/a\nTotal 1,,\nTotal 2,,\n',
        "b.csv": 'grade,id,purpose\nC,3,"a ""car"""\nTotal,,\nTotal,,\n',
        "only_totals.csv": "id,grade\nTotal,\nTotal,\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(text)
    rows = read_loan_csv(spark, scratch_dir).collect()
    got = {(r.source_file, r.line_no): (r.id, r.grade, r.title, r.purpose) for r in rows}
    assert got == {
        ("a.csv", 2): ("1", "A", "two\nlines", None),
        ("a.csv", 3): ("2", "B", None, None),
        ("b.csv", 2): ("3", "C", None, 'a "car"'),
    }
    with pytest.raises(ValueError, match="3 columns or more"):
        read_csv_lines(spark, scratch_dir, most_cells=3)


def test_missing_path_is_named(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv_lines(spark, f"{scratch_dir}/nowhere")


def test_headers_with_an_empty_name_in_another_place_differ(spark, scratch_dir):
    # Deliveries made up for the test. Their records are far shorter than the most cells that are read.
    files = {"a.csv": 'id,,grade\n1,"x ""y""\n",A\nTotal\nTotal\n', "b.csv": "id,grade,\n2,B,x\nTotal\nTotal\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(text)
    lines = read_loan_csv(spark, scratch_dir)
    assert sorted((r.source_file, r.id, r.grade) for r in lines.collect()) == [("a.csv", "1", "A"), ("b.csv", "2", "B")]


def test_only_as_many_cells_are_stored_as_the_widest_header_has(spark, scratch_dir, monkeypatch):
    # Deliveries made up for the test: a longer header in the second file, one name with a comma in it.
    files = {"a.csv": "\nid,grade\n1,A\nTotal\nTotal\n", "b.csv": 'grade,"a, b",id,,purpose\nB,x,2,y,car,more\nTotal\nTotal\n'}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(text)
    widths = []
    monkeypatch.setattr(csv_source, "cut_lineage", lambda df: widths.append(len(df.columns)) or cut_lineage(df))
    lines = read_loan_csv(spark, scratch_dir)
    assert sorted((r.id, r.grade, r["a, b"], r.purpose) for r in lines.collect()) == [("1", "A", None, None), ("2", "B", "x", "car")]
    assert max(widths) <= 10

    with open(os.path.join(scratch_dir, "c.csv"), "w") as out:  # this header goes on in a second line
        out.write('"first\nname",id,' + ",".join(f"n{i}" for i in range(20)) + "\nx,3" + ",z" * 20 + "\nTotal\nTotal\n")
    row = read_loan_csv(spark, scratch_dir).where("id = '3'").first()
    assert (row["first\nname"], row.n19) == ("x", "z")
