"""Column expressions shared by ingest and analysis.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Missing-value codes of the hospital encounter files. A field whose trimmed
# text equals one of these exactly is missing; matching is on text, so -7,
# -9.0 and -99999 are data.
SENTINELS = [
    "-5", "-6", "-8", "-9",
    "-66", "-88", "-99",
    "-666", "-888", "-999",
    "-6666", "-8888", "-9999",
    "-99999999",
    "-666666666", "-888888888", "-999999999",
    "-66.6666666", "-88.8888888", "-99.9999999",
]

# A plain number: optional minus, 0 or digits without a leading zero, then an
# optional fraction. Codes such as 0389, 25E1 or 12D do not qualify.
PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"

# Diagnosis prefix of diabetes and the bypass-family procedure pattern
# (36, any one character, then 1: matches 3611 and 3601, not 3610).
DIABETES_DX = "^250"
BYPASS_PROCEDURE = "^36.1"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_or_sentinel_to_null(c: str | Column, blank_as_null: bool = True) -> Column:
    """Trim spaces; a sentinel code, and with ``blank_as_null`` empty text, becomes null."""
    t = F.trim(col_of(c))
    missing = t.isin(SENTINELS)
    if blank_as_null:
        missing = (t == "") | missing
    return F.when(missing, F.lit(None).cast("string")).otherwise(t)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The sentinel codes as a SQL list and the number pattern, for projections built as SQL text.
SENTINELS_SQL = ", ".join(_sql_text(v) for v in SENTINELS)
PLAIN_NUMBER_SQL = _sql_text(PLAIN_NUMBER)


def cleaned_sql(expr: str, blank_as_null: bool = True) -> str:
    """SQL of :func:`blank_or_sentinel_to_null` applied to the SQL expression ``expr``.

    Wide projections (one column per layout variable) are built as SQL text
    so that a table of any width costs one call to plan.
    """
    trimmed = f"trim({expr})"
    missing = f"('', {SENTINELS_SQL})" if blank_as_null else f"({SENTINELS_SQL})"
    return f"CASE WHEN {trimmed} IN {missing} THEN NULL ELSE {trimmed} END"


def strip_final_cr(c: str | Column) -> Column:
    """Drop one carriage return at the end of a raw line."""
    return F.regexp_replace(col_of(c), "\r$", "")


def first_year(c: str | Column) -> Column:
    """First run of four digits in a name, as an integer (null when absent)."""
    return F.nullif(F.regexp_extract(col_of(c), r"(\d{4})", 1), F.lit("")).try_cast("int")


def name_part(c: str | Column, index: int) -> Column:
    """The index-th (1-based) underscore-separated part of a dataset name."""
    return F.split(col_of(c), "_").getItem(index - 1)


# Text of a double as one SQL expression (one call to build, however wide the
# table): whole values that a double holds exactly go through bigint; other
# values keep the digits of Spark's shortest round-trip text. Where that text is
# in exponent form, the point moves by the exponent instead.
_DOUBLE_TEXT_SQL = r"""
CASE WHEN {c} IS NULL THEN NULL
     WHEN {c} % 1 = 0 AND abs({c}) < 1e15 THEN CAST(CAST({c} AS BIGINT) AS STRING)
     WHEN NOT contains(CAST({c} AS STRING), 'E') THEN CAST({c} AS STRING)
     WHEN abs({c}) < 1 THEN concat(IF({c} < 0, '-0.', '0.'), repeat('0', -1 - {exponent}), {digits})
     WHEN length({digits}) - 1 <= {exponent} THEN concat(IF({c} < 0, '-', ''), rpad({digits}, {exponent} + 1, '0'))
     ELSE concat(IF({c} < 0, '-', ''), left({digits}, {exponent} + 1), '.', substring({digits}, {exponent} + 2))
END"""
_EXPONENT_SQL = "CAST(substring_index(CAST({c} AS STRING), 'E', -1) AS INT)"
_DIGITS_SQL = r"regexp_replace(regexp_replace(substring_index(CAST({c} AS STRING), 'E', 1), '\\.0$', ''), '[-.]', '')"


def number(c: str | Column) -> Column:
    """A column as a number; text that does not read as one (12D, NaN) becomes null."""
    text = F.trim(col_of(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.cast("double"))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_text(name: str) -> Column:
    """Shortest decimal text of a double column, never in exponent form.

    A whole value prints without a point (2.0 gives "2", 10217.0 gives
    "10217"). Other values print their shortest round-trip digits, which is
    what Spark's cast to string gives unless it switches to exponent form
    (below 1e-3 or from 1e7 on); there the same digits are written out.
    """
    c = f"CAST({quoted(name)} AS DOUBLE)"
    return F.expr(_DOUBLE_TEXT_SQL.format(c=c, exponent=_EXPONENT_SQL.format(c=c), digits=_DIGITS_SQL.format(c=c)))


def as_text(name: str, data_type) -> Column:
    """Render a scalar column as text: doubles via :func:`double_text`."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return double_text(name)
    return F.col(name).cast("string")


def code_flag(c: str | Column, pattern: str) -> Column:
    """Regex test of a code; a null code gives false."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))
