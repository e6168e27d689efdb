"""Readers, writers and stage snapshots.

Tables live as ``<root>/<name>.parquet``.  Every reader applies the declared schema,
so column pruning and filter pushdown reach the Parquet scan unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.schemas import SCHEMAS
from foldwise.workspace import join_path, run_dir


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (inferred if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


#: Quotes are doubled inside quoted fields, white space is kept, and only an unquoted empty field is NULL.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "lineSep": "\n"}
#: Stands for a quoted empty field while reading, which Spark would otherwise take for NULL.
EMPTY_FIELD = "\x00empty\x00"


def read_csv(spark: SparkSession, path: str, schema=None, multiline: bool = False) -> DataFrame:
    """Headered CSV, plain or compressed; with ``multiline``, quoted fields may hold line breaks."""
    reader = spark.read.options(**CSV_FORMAT, emptyValue=EMPTY_FIELD, multiLine=multiline)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    texts = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_FIELD, "").otherwise(F.col(c)) for c in texts})


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> str:
    """Headered CSV that :func:`read_csv` reads back unchanged."""
    df.write.mode(mode).options(**CSV_FORMAT).csv(path, compression=compression)
    return path


def save_stage(df: DataFrame, path: str, partition_by: list[str] | None = None,
               mode: str = "overwrite") -> str:
    """Write a typed Parquet snapshot between pipeline stages."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once for ``job`` and read back.  Its readers scan only the columns they need, and
    Spark knows its real size, so that a join broadcasts it if it is small."""
    return df.sparkSession.read.parquet(save_stage(df, run_dir(df.sparkSession, job)))


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def submission(ids: DataFrame, preds: DataFrame, id_col: str, pred_col: str,
               fill: float = 0.0, clip: tuple[float, float] | None = None) -> DataFrame:
    """One ``(id, prediction)`` row per requested id: filled, optionally clipped, sorted."""
    out = ids.select(id_col).join(preds.select(id_col, pred_col), id_col, "left")
    value: Column = F.coalesce(F.col(pred_col).cast("double"), F.lit(float(fill)))
    if clip is not None:
        lo, hi = clip
        value = F.when(value < lo, F.lit(float(lo))).when(value > hi, F.lit(float(hi))).otherwise(value)
    return out.select(id_col, value.alias(pred_col)).orderBy(id_col)
