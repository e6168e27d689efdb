"""What every column of the input tables holds: the spread of numbers, the most common text, the period."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators.profile import exact_quantiles
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.tables import read_table

#: Texts are first counted by this many leading characters and a hash, so long ones aren't shuffled whole.
HEAD = 64
COLUMN = ["table_name", "column_name"]
DAY = 86_400


def _days(d: date) -> int:
    return (d - date(1970, 1, 1)).days


def moments() -> Mapping[str, Column]:
    """Columns that tell a time without being timestamps, as microseconds since 1970 in UTC."""
    day = F.try_to_timestamp("date", F.lit("dd.MM.yyyy")).cast("date")
    return {"date": F.unix_date(day).cast("long") * DAY * 1_000_000,
            "TransactionDT": (F.col("TransactionDT") + _days(date(2017, 11, 30)) * DAY) * 1_000_000}


def _cell(f: T.StructField, told: Mapping[str, Column]) -> Column:
    value, kind = F.col(f"`{f.name}`"), f.dataType
    number = F.when(~F.isnan(value.cast("double")), value.cast("double")) if isinstance(kind, T.NumericType) else F.lit(None).cast("double")
    text = value if isinstance(kind, T.StringType) else F.lit(None).cast("string")
    moment = F.unix_micros(value) if isinstance(kind, T.TimestampType) else told.get(f.name, F.lit(None)).cast("long")
    filled = number.isNotNull() if isinstance(kind, T.NumericType) else value.isNotNull()
    return F.struct(F.lit(f.name).alias("column_name"), filled.alias("filled"), number.alias("number"), text.alias("text"), moment.alias("moment"))


def most_common_texts(cells: DataFrame) -> DataFrame:
    """The most common ``text`` of each column and its number of rows; of equally common ones the first in order.

    The first text in order also has the first head.  So the counts by head and hash tell which head it
    has, and only texts with that head are then counted in full.
    """
    texts = cells.where(F.col("text").isNotNull()).select(*COLUMN, "text", F.left("text", F.lit(HEAD)).alias("head"))
    counts = texts.groupBy(*COLUMN, "head", F.xxhash64("text").alias("h"), F.crc32("text").alias("c")).agg(F.count(F.lit(1)).alias("n"))
    heads = counts.groupBy(*COLUMN).agg(F.min(F.struct(-F.col("n"), "head")).alias("m")).select(*COLUMN, "m.head")
    full = texts.join(F.broadcast(heads), [*COLUMN, "head"]).groupBy(*COLUMN, "text").agg(F.count(F.lit(1)).alias("n"))  # one head a column
    best = full.groupBy(*COLUMN).agg(F.min(F.struct((-F.col("n")).alias("n"), "text")).alias("m"))
    return best.select(*COLUMN, F.col("m.text").alias("top"), (-F.col("m.n")).alias("top_rows"))


def describe_columns(tables: Mapping[str, DataFrame], told: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per column of ``tables``.  NULL and NaN count as not filled; what doesn't apply is NULL.

    ``told`` has the time, in microseconds since 1970, of columns that are no timestamps.
    """
    told = told or {}
    cells = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.explode(F.array(*[_cell(f, told) for f in df.schema])).alias("c")).select("table_name", "c.*")
        for name, df in tables.items()])
    spark = cells.sparkSession
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    plain = cells.groupBy(*COLUMN).agg(
        F.count_if("filled").alias("filled"), F.avg("number").alias("mean"), F.stddev_samp("number").alias("std"), F.min("number").alias("min"),
        F.max("number").alias("max"), F.min("moment").alias("first"), F.max("moment").alias("last"))
    quartiles = exact_quantiles(cells.select(*COLUMN, "number"), "number", [0.25, 0.5, 0.75], COLUMN)
    out = names.join(plain, COLUMN, "left").join(quartiles, COLUMN, "left").join(most_common_texts(cells), COLUMN, "left")

    def utc(micros: str) -> Column:
        return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, CAST({micros} / 1000000BD AS DECIMAL(18, 6)))").alias(micros)

    return out.select(*COLUMN, F.coalesce("filled", F.lit(0)).alias("filled"), "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                      F.col("q2").alias("q75"), "max", "top", "top_rows", utc("first"), utc("last"))


def describe_input_tables(spark: SparkSession, root: str) -> DataFrame:
    """Spread, most common text and period of every column of every declared table."""
    return describe_columns({name: read_table(spark, root, name) for name in SCHEMAS}, moments())


def _describe_sql() -> str:
    def column(table: str, f: T.StructField) -> str:
        x, number, text = f'"{f.name}"', isinstance(f.dataType, T.NumericType), isinstance(f.dataType, T.StringType)
        v = f"CASE WHEN NOT isnan(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END" if number else "CAST(NULL AS DOUBLE)"
        moment = {"date": "CAST(try_strptime(date, '%d.%m.%Y') AS TIMESTAMP)",
                  "TransactionDT": "TIMESTAMP '2017-11-30' + to_seconds(TransactionDT)"}.get(f.name, "CAST(NULL AS TIMESTAMP)")
        if isinstance(f.dataType, T.TimestampType):
            moment = f"CAST({x} AS TIMESTAMP)"
        top = f"(SELECT {{}} FROM (SELECT {x} AS t, count(*) AS n FROM {table} WHERE {x} IS NOT NULL GROUP BY 1 ORDER BY n DESC, t LIMIT 1))"
        return f"""
SELECT '{table}' AS table_name, '{f.name}' AS column_name, count({'v' if number else 'x'}) AS filled, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max,
  {top.format('t') if text else 'CAST(NULL AS VARCHAR)'} AS top, {top.format('n') if text else 'CAST(NULL AS BIGINT)'} AS top_rows,
  min(m) AS first, max(m) AS last
FROM (SELECT {x} AS x, {v} AS v, {moment} AS m FROM {table})"""
    return "\nUNION ALL\n".join(column(t, f) for t, schema in SCHEMAS.items() for f in schema)


DESCRIBE_INPUT_TABLES_SQL = _describe_sql()
