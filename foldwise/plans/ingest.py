"""Bringing tables in: an audit of every column of the input tables, and the retail data
taken from CSV exports to one sales ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators.relational import enrich
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.tables import read_csv, read_table, write_csv
from foldwise.workspace import join_path, run_dir

#: Longer texts are counted by their SHA-256, so that a column of documents isn't shuffled whole.
LONG_TEXT = 64


def comparable_text(field: T.StructField) -> Column:
    """The column's value as text, equal for equal values only; NULL where it is NULL or NaN."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value), (value + F.lit(0.0)).cast("string"))  # -0.0 equals 0.0
    text = value.cast("string")
    return F.when(F.length(text) > LONG_TEXT, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: its rows, missing and distinct values, the rows of its
    most common value, and whether it could serve as a key.

    All tables are counted in one shuffle of (table, column, value), combined before it.
    """
    cells = None
    for name, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), comparable_text(f).alias("value")) for f in df.schema])
        part = df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("cell")).select("table_name", "cell.*")
        cells = part if cells is None else cells.unionByName(part)
    column = ["table_name", "column_name"]
    present = F.col("value").isNotNull()
    found = cells.groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n")).groupBy(*column).agg(
        F.sum("n").alias("rows"), F.sum(F.when(~present, F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"), F.max(F.when(present, F.col("n"))).alias("top_rows"))
    spark = cells.sparkSession
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    counts = ["rows", "missing", "distinct_values", "top_rows"]
    out = names.join(found, column, "left").fillna(0, counts)  # an empty table has no cells
    return out.select(*column, *counts, (F.col("distinct_values") == F.col("rows")).alias("is_key"))


def audit_input_tables(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and dominant values of every column of every declared table."""
    return audit_columns({name: read_table(spark, root, name) for name in SCHEMAS})


def _audit_sql() -> str:
    def column(table: str, f: T.StructField) -> str:
        missing = f'"{f.name}" IS NULL' + (f' OR isnan("{f.name}")' if isinstance(f.dataType, T.DoubleType) else "")
        return f"""
SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE missing), 0) AS BIGINT) AS missing,
       count(*) FILTER (WHERE NOT missing) AS distinct_values,
       coalesce(max(n) FILTER (WHERE NOT missing), 0) AS top_rows,
       coalesce(bool_and(NOT missing AND n = 1), true) AS is_key
FROM (SELECT {missing} AS missing, count(*) AS n FROM {table} GROUP BY "{f.name}")"""
    return "\nUNION ALL\n".join(column(t, f) for t, schema in SCHEMAS.items() for f in schema)


AUDIT_INPUT_TABLES_SQL = _audit_sql()


RETAIL_TABLES = ["daily_sales", "shop_catalog", "item_catalog", "item_categories"]
LEDGER_SCHEMA = ("date date, date_block_num int, shop_id int, shop_name string, item_id int, item_name string, "
                 "item_category_id int, item_category_name string, item_price double, item_cnt_day double")


def sales_ledger(sales: DataFrame, shops: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Every row of ``sales`` with the names of its shop, item and category; NULL where a
    catalogue lacks the id, or where ``date`` (dd.MM.yyyy) names no day."""
    out = enrich(sales, shops.dropDuplicates(["shop_id"]), "shop_id")
    out = enrich(out, items.dropDuplicates(["item_id"]), "item_id")
    out = enrich(out, categories.dropDuplicates(["item_category_id"]), "item_category_id")
    columns = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    return out.withColumn("date", F.try_to_timestamp("date", F.lit("dd.MM.yyyy")).cast("date")).select(*columns)


def ingest_retail_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: export the retail tables as CSV (sales compressed), read them back with their
    declared types, join the names and write the ledger as CSV; returns the ledger as read."""
    out_dir = out_dir or run_dir(spark, "ingest_retail_csv")
    read = {}
    for name in RETAIL_TABLES:
        path = join_path(out_dir, "exports", name)
        write_csv(read_table(spark, root, name), path, compression="gzip" if name == "daily_sales" else None)
        read[name] = read_csv(spark, path, SCHEMAS[name], multiline=True)
    ledger = write_csv(sales_ledger(*(read[n] for n in RETAIL_TABLES)), join_path(out_dir, "ledger"))
    return read_csv(spark, ledger, LEDGER_SCHEMA, multiline=True)


INGEST_RETAIL_CSV_SQL = """
SELECT CAST(try_strptime(s.date, '%d.%m.%Y') AS DATE) AS date, s.date_block_num, s.shop_id, h.shop_name, s.item_id,
       i.item_name, i.item_category_id, c.item_category_name, s.item_price, s.item_cnt_day
FROM daily_sales s
LEFT JOIN (SELECT DISTINCT ON (shop_id) * FROM shop_catalog) h ON h.shop_id = s.shop_id
LEFT JOIN (SELECT DISTINCT ON (item_id) * FROM item_catalog) i ON i.item_id = s.item_id
LEFT JOIN (SELECT DISTINCT ON (item_category_id) * FROM item_categories) c ON c.item_category_id = i.item_category_id
"""
