"""Headed CSV export of the exploration extract and its read-back.

In the header the users' game column is also called ``game_name``, the way BI and
notebook tools expect it.  Reading back resolves the repeated header by position:
the second ``game_name`` becomes ``game_name_1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylens.schemas import EXTRACT_SCHEMA
from paylens.sources.headed_csv import read_headed_csv, write_headed_csv


def export_header(columns: list[str]) -> list[str]:
    """Header names of the export: ``game_name_1`` is written as ``game_name``."""
    return ["game_name" if c == "game_name_1" else c for c in columns]


def write_extract_csv(extract: DataFrame, path: str) -> None:
    """Write the extract as a folder of headed CSV part files at ``path``, which
    must not exist."""
    write_headed_csv(extract, path, export_header(extract.columns))


def read_extract_csv(spark: SparkSession, path: str, types: T.StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Read an exported extract back with its declared column types."""
    return read_headed_csv(spark, path, types)
