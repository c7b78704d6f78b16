"""Scalar column expressions built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.schemas import MONEY_SUM

# White-space characters removed from both ends of names and codes: all that Unicode
# counts as white space, from the control characters to the ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    # Subtracting the remainder first makes the quotient an exact integer.
    whole_days = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((whole_days / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d) -> Column:
    """The instant at which a calendar date starts in UTC."""
    micros = F.unix_date(_col(d)).cast("long") * F.lit(_MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def strip_ws(c) -> Column:
    """Remove surrounding white space, keeping inner text as it is."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def game_key(c) -> Column:
    """Canonical key of a game name: surrounding white space removed and
    lower-cased by Unicode rules.  NULL stays NULL (its own key)."""
    return F.lower(strip_ws(c))


def months_between_months(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (by month fields)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))).cast("int")


def not_equal_or_unknown(a, b) -> Column:
    """``a != b`` where an unknown result (a NULL side) counts as true."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def to_money_sum(c) -> Column:
    """Cast an amount expression to the type of summed money columns."""
    return _col(c).cast(MONEY_SUM)
