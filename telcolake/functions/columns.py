"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Raw feeds spell enumerations in mixed case with stray spaces and pad mobile numbers
with trailing spaces; these helpers give every job the same reading of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcolake.schema import MONEY2

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mobile(c: ColumnOrName) -> Column:
    """A mobile number as it compares: without trailing spaces (a 12th digit stays)."""
    return F.rtrim(col(c))


def enum_is(c: ColumnOrName, value: str) -> Column:
    """True when an enumeration equals ``value`` ignoring case and surrounding spaces."""
    return F.lower(F.trim(col(c))) == value.lower()


def enum_in(c: ColumnOrName, values: Iterable[str]) -> Column:
    return F.lower(F.trim(col(c))).isin([v.lower() for v in values])


def canonical_enum(c: ColumnOrName, domain: Iterable[str]) -> Column:
    """The domain spelling of a value that matches one ignoring case and surrounding
    spaces; any other value trimmed; null stays null."""
    trimmed = F.trim(col(c))
    out = trimmed
    for value in reversed(list(domain)):
        out = F.when(F.lower(trimmed) == value.lower(), F.lit(value)).otherwise(out)
    return out


def plan_name(c: ColumnOrName = "name") -> Column:
    """Plan names are free text; plans are pooled by lower case without trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def key_text(*cols: ColumnOrName) -> Column:
    """Key values as text joined with '|'; a null component is the empty string."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def money(c: ColumnOrName) -> Column:
    """Cast an amount to the two-place money type used by derived amounts."""
    return col(c).cast(MONEY2)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY2)


def timestamp_literal(ts: dt.datetime) -> Column:
    """A time-zone free timestamp literal, so results do not depend on the session zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def as_of_date(as_of: dt.datetime) -> Column:
    return date_literal(as_of.date())
