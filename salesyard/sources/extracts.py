"""Raw extract lines: routing, validation, typing and quarantine.

Extract files arrive as text lines (file path, line number, line).  A line is
routed to its bronze table by the file's path prefix, split on every comma
(quotes are ordinary characters), and checked against the table's declared
schema: field count first, then integer and date syntax, then the text
width.  Good lines become typed rows; bad lines keep their text and the first
rule they break.  Everything is a column expression over the line, so lines
are validated where they are read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesyard.sources.bronze import BRONZE_SCHEMAS, EXTRACT_PREFIXES, TEXT_WIDTH

_INT_RE = r"^[+-]?[0-9]+\z"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def table_of_extract(path: Column) -> Column:
    """The bronze table an extract file feeds, from its path prefix (NULL for unknown files)."""
    expr = None
    for prefix, table in EXTRACT_PREFIXES.items():
        cond = path.startswith(prefix)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _field(i: int) -> Column:
    # Empty fields are NULL; spaces are kept.  ``get`` gives NULL past the end,
    # so the expression is safe wherever the optimizer places it.
    v = F.get(F.col("_fields"), i)
    return F.when(v != "", v)


def _parsed_value(i: int, dtype: T.DataType) -> Column:
    v = _field(i)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(v.rlike(_INT_RE), v.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(v.rlike(_DATE_RE), F.try_to_date(v, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(v.rlike(_DATE_RE), F.try_to_date(v, "yyyy-MM-dd")).cast("timestamp_ntz")
    return v


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return "date"
    return "text"


def _kinds_of_table() -> Column:
    """Per line, the declared kind of each field of its table, as a literal array."""
    expr = None
    for table, schema in BRONZE_SCHEMAS.items():
        kinds = F.array(*[F.lit(_kind(f.dataType)) for f in schema.fields])
        cond = F.col("table_name") == table
        expr = F.when(cond, kinds) if expr is None else expr.when(cond, kinds)
    return expr


def _bad_type(v: Column, k: Column) -> Column:
    present = v != ""
    bad_int = ~(v.rlike(_INT_RE) & v.try_cast("int").isNotNull())
    bad_long = ~(v.rlike(_INT_RE) & v.try_cast("bigint").isNotNull())
    bad_date = ~(v.rlike(_DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())
    return present & (F.when(k == "int", bad_int).when(k == "bigint", bad_long)
                      .when(k == "date", bad_date).otherwise(F.lit(False)))


def _bad_width(v: Column, k: Column, width: int) -> Column:
    return (k == "text") & (F.length(v) > width)


def _any(flags: Column) -> Column:
    return F.coalesce(F.array_contains(flags, True), F.lit(False))


def _reason() -> Column:
    """The first rule the line breaks, NULL for a good line."""
    fields, kinds = F.col("_fields"), F.col("_kinds")
    return (F.when(F.size(fields) != F.size(kinds), F.lit("field_count"))
            .when(_any(F.zip_with(fields, kinds, _bad_type)), F.lit("type"))
            .when(_any(F.zip_with(fields, kinds, lambda v, k: _bad_width(v, k, TEXT_WIDTH))), F.lit("width")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines of known extracts with their table, fields and first broken rule.

    Header lines (line 1) and empty lines are skipped.  Output columns:
    ``extract, line_no, line, table_name, _fields, reason`` (reason NULL = good).
    """
    text = _strip_cr(F.col("line"))
    staged = (lines.select("extract", "line_no", "line", table_of_extract(F.col("extract")).alias("table_name"),
                           text.alias("_text"))
              .where(F.col("table_name").isNotNull() & (F.col("line_no") != 1) & (F.col("_text") != "")))
    split = staged.withColumn("_fields", F.split(F.col("_text"), ",", -1)) \
        .withColumn("_kinds", _kinds_of_table())
    return split.withColumn("reason", _reason()).drop("_kinds")


def typed_rows(classified: DataFrame, table: str, keep_position: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Good lines of one table as typed rows in the declared schema, followed by the columns ``also``."""
    schema = BRONZE_SCHEMAS[table]
    good = classified.where((F.col("table_name") == table) & F.col("reason").isNull())
    values = [_parsed_value(i, f.dataType).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    lead = [F.col("extract"), F.col("line_no")] if keep_position else []
    return good.select(*lead, *values, *also)


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad data lines with their stored text and the first rule they break."""
    return classified.where(F.col("reason").isNotNull()).select("extract", "line_no", "line", "reason")
