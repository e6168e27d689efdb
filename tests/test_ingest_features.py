"""The column audit, the CSV ledger and the dense and per-period payment features, against
their SQL statements and on texts that CSV files easily change."""

import pytest

from foldwise.plans import ingest
from foldwise.sources.tables import read_csv, write_csv


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_keeps_every_text(spark, tmp_path, compression):
    texts = [None, "", " ", " a ", "\ta", "a,b", '"', 'a"b', '""', "\\", 'a\\"b', "\\,", "a\nb", "a\r\nb", "a\rb", "\r", "\n", "#a", "null",
             "é", "é", "NaN", "'", "x" * 5000]
    rows = [(k, t, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, a string, b string").coalesce(2)
    path = write_csv(df, str(tmp_path / "t"), compression=compression)
    assert sorted(tuple(r) for r in read_csv(spark, path, df.schema, multiline=True).collect()) == rows


def test_audit_counts_by_hand(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("A", float("nan")), (None, 1.0)], "t string, x double")
    found = {r["column_name"]: tuple(r)[2:] for r in ingest.audit_columns({"one": df, "none": df.limit(0)}).collect() if r["table_name"] == "one"}
    assert found == {"t": (4, 1, 2, 2, False), "x": (4, 1, 2, 2, False)}
    empty = ingest.audit_columns({"none": df.limit(0)}).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, 0, True)] * 2
