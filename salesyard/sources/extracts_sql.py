"""Extract-line parsing restated as plain SQL for DuckDB, over the ``extract_lines`` view.

The test suite compares these statements with the Spark parsing and
quarantine in :mod:`salesyard.sources.extracts`.
"""

from __future__ import annotations

from salesyard.sources.bronze import BRONZE_SCHEMAS, EXTRACT_PREFIXES

_KINDS = {"bigint": "BIGINT", "int": "INTEGER"}


def _kind(dtype) -> str:
    name = dtype.simpleString()
    if name in ("bigint", "int"):
        return name
    if name in ("date", "timestamp_ntz"):
        return "date"
    return "text"


def _bad_type(v: str, kind: str) -> str:
    if kind in _KINDS:
        return f"({v} <> '' AND NOT (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS {_KINDS[kind]}) IS NOT NULL))"
    if kind == "date":
        return (f"({v} <> '' AND NOT (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL))")
    return "FALSE"


def _reason(table: str) -> str:
    fields = BRONZE_SCHEMAS[table].fields
    types = " OR ".join(_bad_type(f"f[{i + 1}]", _kind(f.dataType)) for i, f in enumerate(fields)) or "FALSE"
    widths = " OR ".join(f"length(f[{i + 1}]) > 50" for i, f in enumerate(fields) if _kind(f.dataType) == "text")
    return (f"CASE WHEN len(f) <> {len(fields)} THEN 'field_count' WHEN {types} THEN 'type' "
            f"WHEN {widths or 'FALSE'} THEN 'width' END")


_ROUTE = " ".join(f"WHEN starts_with(extract, '{p}') THEN '{t}'" for p, t in EXTRACT_PREFIXES.items())

CLASSIFIED_CTES = f"""
WITH routed AS (
  SELECT extract, line_no, line, CASE {_ROUTE} END AS table_name,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM extract_lines
), split AS (
  SELECT *, string_split(text, ',') AS f FROM routed
  WHERE table_name IS NOT NULL AND line_no <> 1 AND text <> ''
), classified AS (
  SELECT *, CASE {" ".join(f"WHEN table_name = '{t}' THEN {_reason(t)}" for t in BRONZE_SCHEMAS)} END AS reason
  FROM split
)
"""


def _value(i: int, dtype) -> str:
    v = f"nullif(f[{i + 1}], '')"
    kind = _kind(dtype)
    if kind in _KINDS:
        return f"CAST({v} AS {_KINDS[kind]})"
    if dtype.simpleString() == "date":
        return f"CAST(strptime({v}, '%Y-%m-%d') AS DATE)"
    if dtype.simpleString() == "timestamp_ntz":
        return f"CAST(strptime({v}, '%Y-%m-%d') AS TIMESTAMP)"
    return v


def _typed(table: str) -> str:
    cols = ", ".join(f"{_value(i, f.dataType)} AS {f.name}" for i, f in enumerate(BRONZE_SCHEMAS[table].fields))
    return CLASSIFIED_CTES + (f"SELECT extract, line_no, {cols} FROM classified "
                              f"WHERE table_name = '{table}' AND reason IS NULL")


PARSE_SALES_EXTRACT_SQL = _typed("crm_sales_details")
PARSE_CUSTOMER_EXTRACT_SQL = _typed("crm_cust_info")
QUARANTINE_EXTRACT_LINES_SQL = CLASSIFIED_CTES + \
    "SELECT extract, line_no, line, reason FROM classified WHERE reason IS NOT NULL"

# Query name -> SQL stating its result.
EXTRACT_SQL: dict[str, str] = {
    "parse_sales_extract": PARSE_SALES_EXTRACT_SQL,
    "parse_customer_extract": PARSE_CUSTOMER_EXTRACT_SQL,
    "quarantine_extract_lines": QUARANTINE_EXTRACT_LINES_SQL,
}
