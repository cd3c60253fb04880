"""Bronze position rules: totals lines, re-sent copies, head samples, absent columns."""

from __future__ import annotations

import random

import pytest

from creditmart.operators import bronze as bronze_ops


def _raw(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, id string, loan_amnt string")


def test_totals_lines_and_copies_removed(spark):
    # Made-up delivered lines: file a has 3 data lines, one sent twice, and 2 totals lines;
    # file b has only its totals lines.
    rows = [("a", 2, "1", "10"), ("a", 3, "2", "20"), ("a", 3, "2", "20"), ("a", 4, "3", "x"),
            ("a", 5, "Total amount funded in policy code 1: 30", None), ("a", 6, "Total", None),
            ("b", 2, "Total", None), ("b", 3, "Total", None)]
    got = sorted((r.source_file, r.line_no, r.id, r.loan_amnt)
                 for r in bronze_ops.bronze_lines(_raw(spark, rows)).collect())
    assert got == [("a", 2, "1", 10.0), ("a", 3, "2", 20.0), ("a", 4, "3", None)]


def test_any_number_of_copies_is_one_line(spark):
    # Made-up deliveries: lines sent up to five times, gaps, lines around the ends of blocks.
    rng = random.Random(4)
    rows = []
    for name in "abcdef":
        positions = sorted(rng.sample(range(2, 400), rng.choice([1, 2, 3, 90, 250])) + [63, 64, 127])
        rows += [(name, i, f"{name}{i}", "1") for i in positions for _ in range(rng.choice([1, 1, 1, 2, 3, 4, 5]))]
    want = {name: sorted({r[1] for r in rows if r[0] == name})[:-2] for name in "abcdef"}
    raw = _raw(spark, rows).repartition(3)
    got = sorted((r.source_file, r.line_no) for r in bronze_ops.data_lines(raw).collect())
    assert got == [(name, i) for name in "abcdef" for i in want[name]]


def test_only_copies_are_shuffled(spark):
    rows = [("a", i, str(i), "1") for i in range(2, 200)]
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan(bronze_ops.data_lines(_raw(spark, rows)))
    resent = plan(bronze_ops.data_lines(_raw(spark, rows + rows[:1])))
    assert "Union" in resent and resent.count("Aggregate") == 1


def test_head_sample_keeps_first_lines_in_file_order(spark):
    rows = [("b", i, str(i), "1") for i in range(2, 6)] + [("a", i, str(i), "1") for i in range(2, 5)]
    rows.append(("a", 3, "3", "1"))
    raw = _raw(spark, rows).repartition(3)
    got = sorted((r.source_file, r.line_no) for r in bronze_ops.bronze_lines(raw, sample_size=4).collect())
    assert got == [("a", 2), ("a", 3), ("a", 4), ("b", 2)]
    assert bronze_ops.bronze_lines(raw, sample_size=100).count() == 7


def test_absent_whitelisted_columns_warn(spark):
    with pytest.warns(UserWarning, match="loan_status"):
        absent = bronze_ops.warn_absent(["id", "source_file"])
    assert "grade" in absent and "id" not in absent
