"""Upload parsing against a line-by-line restatement of the rules."""

import pyarrow.parquet as pq

from csv_reference import parse, same
from gatewise.sources import csv_uploads as U


def check(spark, rows):
    df = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    good_df, bad_df = U.load_uploads(df)
    want_good, want_bad = parse(rows)
    got = {(r[0], r[1]): tuple(r[2:]) for r in good_df.collect()}
    assert set(got) == set(want_good)
    for k, v in want_good.items():
        assert all(same(a, b) for a, b in zip(got[k], v)), k
    assert {(r[0], r[1]) for r in bad_df.collect()} == want_bad


def test_stored_uploads(spark, odd_dir):
    t = pq.read_table(f"{odd_dir}/csv_uploads.parquet").to_pylist()
    check(spark, [(r["upload_id"], r["line_no"], r["line"]) for r in t])


def test_odd_lines(spark):
    # Made-up upload lines for the test: byte-order mark, quotes, CR, comments, junk.
    rows = [
        (1, 0, "﻿id, Time ,V1,Amount,Class\r"),
        (1, 1, '5,"12",1e-3,"2.50",1.0\r'),
        (1, 2, "6,13,NaN,,0"),
        (1, 3, "# a comment line"),
        (1, 4, ""),
        (1, 5, "7,14,abc,1,0"),
        (1, 6, "8,15,1,1"),
        (1, 7, "9.5,15,1,1,1"),
        (1, 8, "10,16,1,1,2"),
        (2, 1, "1,2,3"),
        (3, 0, "V1,Unnamed: 0"),
        (3, 1, " .5 ,x"),
    ]
    check(spark, rows)


def test_schema_report(spark):
    df = spark.createDataFrame([(1, 0, "Class,b,V2,extra"), (2, 0, "a,b")], "upload_id long, line_no int, line string")
    rep = {r["upload_id"]: r for r in U.schema_report(U.headers(df), ["a", "b"], "Class").collect()}
    assert rep[1]["missing"] == ["a"] and rep[1]["extra"] == ["V2", "extra"] and rep[1]["has_label"]
    assert not rep[1]["accepted"] and rep[2]["accepted"] and rep[2]["n_columns"] == 2
