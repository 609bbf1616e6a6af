"""Column expressions with the warehouse's arithmetic, date and text rules.

The business rules were written for a database whose integer division and
averages truncate, whose date differences count calendar boundaries, and whose
text comparisons ignore case and trailing spaces.  Spark's defaults differ on
every one of these points, so the rules live here, as plain ``Column``
builders, and the rest of the library uses nothing else for them.  All of them
are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lit_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


# ---------------------------------------------------------------- arithmetic


def int_div(numerator, denominator) -> Column:
    """Integer division truncated toward zero; a zero divisor gives NULL.

    ``-7 div 2`` is ``-3``.  The result is a 64-bit integer.
    """
    den = _c(denominator)
    return F.call_function("div", _c(numerator), F.nullif(den, F.lit(0)))


def int_avg(column) -> Column:
    """Truncated mean of the non-NULL values of an integer column (an aggregate).

    ``sum div count``; all-NULL input gives NULL.
    """
    c = _c(column)
    return int_div(F.sum(c), F.count(c))


def avg_ratio(numerator, denominator, digits: int) -> Column:
    """Mean of per-row ratios as doubles, rounded half away from zero.

    Rows whose divisor is zero or NULL, or whose numerator is NULL, are
    skipped.  The mean is rounded as a decimal so that ``1.005`` rounds up.
    """
    ratio = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
    mean = F.avg(ratio)
    return F.round(mean.cast("decimal(38,12)"), digits).cast("double")


def percent_of(part, total, digits: int = 2) -> Column:
    """``100 * part / total`` computed exactly and rounded half away from zero.

    NULL when the total is zero or either side is NULL.
    """
    p, t = _c(part).cast("decimal(20,0)"), _c(total).cast("decimal(20,0)")
    # Whole numbers only: half the divisor is added before an integer division.
    scaled = 2 * F.abs(p) * F.lit(100 * 10**digits).cast("decimal(12,0)") + F.abs(t)
    units = F.call_function("div", scaled, F.nullif(2 * F.abs(t), F.lit(0)))
    return F.signum(p.cast("double")) * F.signum(t.cast("double")) * units / F.lit(float(10**digits))


# --------------------------------------------------------------------- dates


def year_diff(start, end) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end``."""
    return F.year(_c(end)) - F.year(_c(start))


def month_diff(start, end) -> Column:
    """Calendar month boundaries crossed: 12 x years + months.

    2020-12-31 to 2021-01-01 is one month; 2020-01-01 to 2020-12-31 is eleven.
    """
    s, e = _c(start), _c(end)
    return F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)


def parse_int_date(column) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL when the value is NULL, not positive, not exactly eight digits, or
    names no real day (``20130231``).  Pure integer arithmetic: the digits are
    split with division and checked against the month's last day, so no text
    is formatted or parsed per row.
    """
    c = _c(column)
    year = F.floor(c / 10_000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    first = F.make_date(year, month, F.lit(1))
    plausible = c.between(10_000_000, 99_999_999) & month.between(1, 12) & day.between(1, 31)
    # Nested so that the month's first day is only built from a valid month.
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1)))


def null_future_dates(column, as_of) -> Column:
    """Keeps a date on or before ``as_of``; later dates become NULL (no lower bound)."""
    c = _c(column)
    return F.when(c <= lit_date(as_of), c)


def fill_default(column, value) -> Column:
    """The column, or ``value`` where it is NULL; other values (negatives too) are kept."""
    return F.coalesce(_c(column), F.lit(value))


# ---------------------------------------------------------------------- text


def trim_spaces(column) -> Column:
    """Removes leading and trailing U+0020 spaces only (tabs and CR stay)."""
    return F.trim(_c(column))


def strip_line_breaks(column) -> Column:
    """Removes every CR and LF, then outer spaces.  A blank value becomes ''."""
    return F.trim(F.translate(_c(column), "\r\n", ""))


def decode_codes(column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE,
                 trim_left: bool = False) -> Column:
    """Expands a short code into its label, ignoring case and trailing spaces.

    Leading spaces are significant unless ``trim_left`` is set, so ``' S'``
    stays unknown for customer codes.  NULL and unknown codes get ``default``.
    """
    key = F.upper(F.trim(_c(column)) if trim_left else F.rtrim(_c(column)))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def split_category_id(column) -> Column:
    """Characters 1-5 of a product key, with ``-`` turned into ``_``."""
    return F.replace(F.substring(_c(column), 1, 5), F.lit("-"), F.lit("_"))


def split_product_number(column) -> Column:
    """Characters 7 onward of a product key ('' when the key is shorter)."""
    c = _c(column)
    return F.substring(c, 7, 2_147_483_647)


def strip_key_prefix(column, prefix: str = "NAS") -> Column:
    """Drops a leading prefix in any case, then trims and upper-cases the rest.

    Keys without the prefix are returned unchanged.
    """
    c = _c(column)
    rest = F.substring(c, len(prefix) + 1, 2_147_483_647)
    return F.when(F.upper(c).startswith(prefix.upper()), F.upper(F.trim(rest))).otherwise(c)


def remove_separator(column, sep: str = "-") -> Column:
    """Removes every occurrence of ``sep``."""
    return F.replace(_c(column), F.lit(sep), F.lit(""))


def normalize_gender(column, as_written: bool = False) -> Column:
    """Maps free-text gender to ``Female``, ``Male`` or ``N/A``.

    The value is upper-cased; one containing ``F`` is Female, else one
    containing ``M`` is Male.  ``as_written`` reproduces the original rule:
    Female needs an ``F`` and no ``MALE``, which ``FEMALE`` contains, so
    ``FEMALE`` falls through to Male.
    """
    u = F.upper(_c(column))
    if as_written:
        return (F.when(u.contains("F") & ~u.contains("MALE"), F.lit("Female"))
                .when(u.contains("M"), F.lit("Male"))
                .otherwise(F.lit(NOT_AVAILABLE)))
    return (F.when(u.contains("F"), F.lit("Female"))
            .when(u.contains("M"), F.lit("Male"))
            .otherwise(F.lit(NOT_AVAILABLE)))


def prefer_source(primary, fallback, missing: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is missing, else the fallback, upper-cased."""
    p = _c(primary)
    return F.upper(F.coalesce(F.nullif(p, F.lit(missing)), _c(fallback), F.lit(missing)))


def concat_strict(*columns) -> Column:
    """Concatenation that is NULL when any part is NULL (text ``+``)."""
    return F.concat(*[_c(c) for c in columns])


def concat_lenient(*columns) -> Column:
    """Concatenation that reads NULL parts as empty text (``CONCAT``)."""
    return F.concat(*[F.coalesce(_c(c), F.lit("")) for c in columns])


def full_name(first, last, strict: bool = False) -> Column:
    """First name, one space, last name.

    ``strict`` gives NULL when either part is NULL; otherwise NULL parts are
    empty, so a row with no names gives a single space.
    """
    if strict:
        return concat_strict(first, F.lit(" "), last)
    return concat_lenient(first, F.lit(" "), last)


def text_length(column) -> Column:
    """Length ignoring trailing spaces, of text or of an integer's digits."""
    return F.length(F.rtrim(_c(column).cast("string")))


# ------------------------------------------------------------------- banding


def band(column, rules: Sequence[tuple[object, object, str]], default: str) -> Column:
    """Labels a value by the first ``(low, high, label)`` rule it meets.

    ``low`` or ``high`` may be None for an open end; both ends are inclusive.
    NULL values and values meeting no rule get ``default``.
    """
    c = _c(column)
    expr = None
    for low, high, label in rules:
        if low is None and high is None:
            cond = c.isNotNull()
        elif low is None:
            cond = c <= F.lit(high)
        elif high is None:
            cond = c >= F.lit(low)
        else:
            cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def spend_segment(lifespan, spend, months: int = 12, threshold: int = 5000) -> Column:
    """``VIP`` at >= 12 months and spend > 5000, ``Regular`` at >= 12 months, else ``New``.

    Unknown lifespan or spend falls through to ``New``.
    """
    life, s = _c(lifespan), _c(spend)
    return (F.when((life >= months) & (s > threshold), F.lit("VIP"))
            .when((life >= months) & (s <= threshold), F.lit("Regular"))
            .otherwise(F.lit("New")))


# Age bands of the customer report: (low, high, label), first match wins.
AGE_BANDS = [
    (None, 19, "Under 20"),
    (20, 29, "20-29"),
    (30, 39, "30-39"),
    (40, 49, "40-49"),
]
AGE_BAND_DEFAULT = "50 and above"

# Cost bands of the product catalogue: (low, high, label), first match wins.
COST_BANDS = [
    (None, 99, "Below 100"),
    (100, 500, "100-500"),
    (501, 1000, "500-1000"),
]
COST_BAND_DEFAULT = "Above 1000"


def product_segment(total_sales, high: int = 50000, mid: int = 10000) -> Column:
    """``High-Performer`` above 50000, ``Mid-Range`` from 10000, else ``Low-Performer``."""
    s = _c(total_sales)
    return (F.when(s > high, F.lit("High-Performer"))
            .when(s >= mid, F.lit("Mid-Range"))
            .otherwise(F.lit("Low-Performer")))
