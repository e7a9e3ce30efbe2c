"""Typed values out of text fields of the change log, which quotes everything."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(text: Column | str) -> Column:
    """Text amount as DECIMAL(18,2); NULL when null, empty or not a number."""
    return _col(text).try_cast(MONEY)


def integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Text holding a whole number as an integer type; NULL otherwise."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def field(record: Column | str, name: str) -> Column:
    """Value of ``name`` in a record map; NULL when the name is missing."""
    return F.try_element_at(_col(record), F.lit(name))
