"""Declared schemas, readers and writers for the workload tables."""

from foldwise.sources.schemas import SCHEMAS, schema_of
from foldwise.sources.tables import (
    load_stage,
    read_csv,
    read_table,
    save_stage,
    submission,
    write_csv,
)

__all__ = [
    "SCHEMAS",
    "schema_of",
    "read_table",
    "read_csv",
    "write_csv",
    "save_stage",
    "load_stage",
    "submission",
]
