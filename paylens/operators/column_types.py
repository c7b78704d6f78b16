"""Types of text columns, found from every value.

Whether a type fits is settled by one conjunction for each column and type.  These
are combined before they are shuffled, so all values of all files count, in any
order, and one row reaches the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?"
#: Types from the narrowest to the widest: the form of a value, and the type that
#: must hold it.  A value without a form for its column is text.
FORMS = {
    "boolean": ("true|false", None),
    "int": (r"[+-]?\d+", "int"),
    "bigint": (r"[+-]?\d+", "bigint"),
    "double": (r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", None),
    "date": (_DATE, "date"),
    "timestamp": (f"{_DATE}[T ]{_TIME}", "timestamp"),
}


def _fits(value: Column, form: str, kind: str | None) -> Column:
    matches = value.rlike(rf"\A({form})\z")
    if kind:
        matches &= value.try_cast(kind).isNotNull()
    return F.when(value.isNotNull(), matches)


def column_types(texts: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null, nulls)`` for each column of
    ``texts``, all of which hold text.

    ``data_type`` is the first of ``FORMS`` that fits every value, or else
    ``string``, as for a column without values.
    """
    found = []
    for at, name in enumerate(texts.columns, 1):
        value = F.col(f"`{name}`")
        fits = [F.when(F.bool_and(_fits(value, *form)), F.lit(kind)) for kind, form in FORMS.items()]
        found.append(
            F.struct(
                F.lit(at).alias("position"),
                F.lit(name).alias("column_name"),
                F.coalesce(*fits, F.lit("string")).alias("data_type"),
                F.count(value).alias("non_null"),
                F.count_if(value.isNull()).alias("nulls"),
            )
        )
    return texts.agg(F.array(*found).alias("columns")).select(F.inline("columns"))
