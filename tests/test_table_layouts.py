"""Jobs give the same result whatever files hold their input."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from flowlens.sources.csv_io import first_lines, read_flow_csv


def test_csv_columns_are_matched_by_header(spark, scratch):
    for name, lines in {"a": "x, y\n1,2\n", "b": "y,x\n4,3\n", "c": "x\n5\n"}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write(lines)
    rows = read_flow_csv(spark, scratch)
    assert [c.strip() for c in rows.columns] == ["x", "y"]
    assert sorted((r[0], r[1]) for r in rows.collect()) == [("1", "2"), ("3", "4"), ("5", None)]


def test_first_lines_of_split_and_packed_files(spark, scratch):
    sizes = {"large + 1%.csv": 60_000, "small.csv": 3, "other.csv": 2, "empty.csv": 0}
    for name, n in sizes.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.writelines(f"{name} {i}\n" for i in range(n))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("400000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = {os.path.basename(r.file): r.line for r in first_lines(spark, [scratch]).collect()}
            assert found == {name: f"{name} 0" for name, n in sizes.items() if n}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read_flow_csv(spark, os.path.join(scratch, "large*")).count() == 59_999
