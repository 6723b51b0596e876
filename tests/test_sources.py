"""Line numbering across file splits, plain and BZ2, against a direct count."""

from __future__ import annotations

import bz2
import os
import tempfile


def _files(folder: str) -> dict[str, list[str]]:
    files = {}
    for i, n in enumerate([1, 2000, 3500]):
        lines = [f"file{i},line{j}," + "x" * (j % 37) for j in range(n)]
        files[f"f{i}.csv"] = lines
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    with bz2.open(os.path.join(folder, "g.csv.bz2"), "wt") as fh:
        fh.write("\n".join(files["f2.csv"]) + "\n")
    files["g.csv.bz2"] = files["f2.csv"]
    return files


def test_typed_csv_scan_over_plain_and_bz2_files(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from tarmac.sources.csv_files import read_csv_typed

    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    # Made-up rows: NA tokens, empty and quoted-empty fields, short and long
    # rows, a decimal and a blank-prefixed value in integer columns.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('s1,i1,i2,s2\nNA,NA,7,x\n,1,,""\na,1\na,1,2,b,extra\na,1.5,2,b\n" q",+5, 7,"N,1"\n')
    with bz2.open(os.path.join(folder, "b.csv.bz2"), "wt") as fh:
        fh.write("s1,i1,i2,s2\nz,9,9,z\n")
    schema = StructType(
        [StructField("s1", StringType()), StructField("i1", IntegerType()), StructField("i2", IntegerType()), StructField("s2", StringType())]
    )
    rows = sorted((tuple(r) for r in read_csv_typed(spark, folder, schema).collect()), key=repr)
    assert rows == sorted(
        [
            ("NA", None, 7, "x"),
            (None, 1, None, None),
            ("a", 1, None, None),
            ("a", 1, 2, "b"),
            ("a", None, 2, "b"),
            (" q", 5, None, "N,1"),
            ("z", 9, 9, "z"),
        ],
        key=repr,
    )
    na = read_csv_typed(spark, [os.path.join(folder, "a.csv")], schema, na_strings=True)
    assert na.where("s1 IS NULL").count() == 2
