"""Folders of CSV files that each begin with a header row.

Spark's own CSV writer rejects repeated column names, which extracts for
notebooks do have.  Here rows are rendered by ``to_csv`` and the first row of
each file brings the header along, so that writing stays inside the JVM.

Text is written exactly: surrounding spaces are kept, NULL is an empty field and
an empty string is ``""``; timestamps keep microseconds and their UTC offset,
decimals their places.  A text value made of a single NUL character would read
back as an empty string.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
}

#: Rows of one file.  A file whose text may hold line breaks is read by one task.
ROWS_PER_FILE = 500_000

# Spark's reader turns a quoted empty field into the NULL token when the
# two coincide; quoted empty fields are read as this mark (a NUL character,
# which does not occur in the text) and turned back into "".
_EMPTY_MARK = "\u0000"


def _header_line(names: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(names)
    return buf.getvalue()


def write_headed_csv(df: DataFrame, path: str, names: list[str] | None = None) -> None:
    """Write ``df`` as CSV files at ``path``, each with a header of ``names``, by
    default the column names.

    Fails if ``path`` exists, so an earlier export is never overwritten.  An
    empty table gives files without a header.
    """
    # The low 33 bits of this id number the rows of a partition, which is cut into
    # files of as many rows, each with one more record for its header.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) % ROWS_PER_FILE == 0
    line = F.to_csv(F.struct(*[F.col(c) for c in df.columns]), CSV_OPTIONS)
    rendered = df.select(first.alias("first"), line.alias("line"))
    header = F.lit(_header_line(names or df.columns))
    lines = F.when(F.col("first"), F.array(header, "line")).otherwise(F.array("line"))
    rendered.select(F.explode(lines).alias("value")).write.option("maxRecordsPerFile", ROWS_PER_FILE + 1).text(path)


def resolve_header(names: list[str]) -> list[str]:
    """Make repeated header names unique: the k-th repeat gets ``_k``."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}_{k}")
        seen[n] = k + 1
    return out


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of the files at ``path``, repeated ones resolved; none if
    no file has rows."""
    first = spark.read.text(path).filter(F.col("value") != "").first()
    return resolve_header(next(csv.reader([first["value"]]))) if first else []


def read_headed_csv(spark: SparkSession, path: str, types: T.StructType | None = None) -> DataFrame:
    """Read files written by :func:`write_headed_csv`.

    Columns take their type from ``types`` by name; others, and all without
    ``types``, are text.  A value that doesn't fit its type stops the read instead
    of silently becoming NULL.
    """
    known = {f.name: f.dataType for f in types.fields} if types else {}
    names = read_header(spark, path) or list(known)
    schema = T.StructType([T.StructField(n, known.get(n, T.StringType()), True) for n in names])
    if not names:
        return spark.createDataFrame([], schema)
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[
            F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in df.columns
        ]
    )
