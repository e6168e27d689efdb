"""The description of input columns against plain SQL and by hand."""

import datetime as dt

import pytest

from foldwise.plans import describe
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(describe.describe_input_tables(spark, root), duck(root), describe.DESCRIBE_INPUT_TABLES_SQL)


def test_by_hand(spark):
    long = "x" * describe.HEAD
    rows = [(1.0, long + "b", dt.datetime(2024, 3, 1)), (2.0, long + "a", None), (4.0, long + "b", dt.datetime(2024, 2, 1, 5)),
            (10.0, long + "a", None), (float("nan"), "z", None), (None, None, None)]
    df = spark.createDataFrame(rows, "n double, t string, at timestamp")
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in describe.describe_columns({"one": df, "none": df.limit(0)}).collect()}
    none = (None,) * 11
    assert found["one", "n"] == (4, 4.25, pytest.approx(4.0311, abs=1e-4), 1.0, 1.75, 3.0, 5.5, 10.0, None, None, None, None)
    assert found["one", "t"] == (5, *none[:7], long + "a", 2, None, None)
    assert found["one", "at"] == (2, *none[:9], dt.datetime(2024, 2, 1, 5), dt.datetime(2024, 3, 1))
    assert found["none", "n"] == found["none", "t"] == (0, *none)
