"""Schema operators and table readers and writers."""

import pytest

from gatewise.operators import schema as S
from gatewise.sources.tables import read_csv_table, write_table


def test_feature_schema_falls_back_to_last_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1)], "a double, b double, y int")
    assert S.feature_schema(df, "Class") == S.FeatureSchema(("a", "b"), "y")
    assert [r["role"] for r in S.schema_table(df).collect()] == ["feature", "feature", "label"]


def test_select_and_align(spark):
    df = spark.createDataFrame([(1.0, "x", 2.0, 0)], "b double, s string, a double, Class int")
    assert S.select_features(df, ["a", "zz", "b"]).columns == ["a", "b"]
    assert S.select_by_type(df, "numeric", 2).columns == ["b", "a"]
    aligned, missing, extra = S.align_features(df, ["a", "b"], "Class")
    assert aligned.columns == ["a", "b", "Class"] and missing == [] and extra == ["s"]
    with pytest.raises(S.AlignmentError):
        S.align_features(df, ["a", "c"], "Class")
    with pytest.raises(S.AlignmentError):
        S.align_features(df, ["a", "b"], "Class", width=3)
    row = S.assemble(df, ["a", "b"], "Class").first()
    assert row["features"] == [2.0, 1.0] and row["Class"] == 0


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.5, 1), (2, 1.5, 0)], "id long, V1 double, Class int")
    write_table(df, str(tmp_path / "t"), "csv")
    back = read_csv_table(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception):
        write_table(df, str(tmp_path / "t"), "csv")
