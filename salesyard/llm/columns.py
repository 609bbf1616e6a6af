"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The runs of non-whitespace characters (ASCII whitespace) of a text; no words for NULL."""
    body = F.btrim(text, F.lit(WHITESPACE))
    return F.when(F.coalesce(F.length(body), F.lit(0)) == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(body, r"[ \t-\r]+", -1))


def fresh_name(df: DataFrame | Iterable[str], stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use yet (case ignored)."""
    taken = {c.lower() for c in (df.columns if isinstance(df, DataFrame) else df)}
    name = f"__{stem}"
    while name.lower() in taken:
        name += "_"
    return name
