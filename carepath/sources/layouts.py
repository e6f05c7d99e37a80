"""Layout specifications of delivered files, read as Spark jobs.

A layout spec is a text file. Its legend lines (``14- 17   Starting column
of variable in ASCII file``) say which character positions of a body line
hold which field; its body lines, one per variable or data element, are cut
by that legend into the file's catalog. State specs (``*.loc``) describe
fixed-width files; national specs (``*.TXT``) describe headerless CSV files.

Specs arrive as rows ``(spec_name, line_no, line)``. Every step here is a
DataFrame transformation over all specs at once; the legend is joined to the
body lines on the spec name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Legend-line patterns. State specs: start-end then the label. National
# specs also allow a single position (start = end) and spaces around the
# hyphen, and need a non-blank label.
STATE_LEGEND = r"^\s*(\d+)-\s*(\d+)\s+(.*?)\s*$"
NATIONAL_LEGEND = r"^\s*(?:(\d+)\s*-\s*)?(\d+)\s+(.*?)\s*$"

# Header lines before the body: 20 in state specs, 18 in national specs.
STATE_HEADER_LINES = 20
NATIONAL_HEADER_LINES = 18

# Catalog field names the ingest jobs read.
VARIABLE_NAME = "Variable name"
START_COLUMN = "Starting column of variable in ASCII file"
END_COLUMN = "Ending column of variable in ASCII file"
ELEMENT_LABEL = "Data element label"
ELEMENT_NAME = "Data element name"
ELEMENT_NUMBER = "Data element number"



def is_state_spec() -> F.Column:
    return F.col("spec_name").endswith(".loc")


def is_national_spec() -> F.Column:
    return F.col("spec_name").endswith(".TXT")


def layout_legend(specs: DataFrame) -> DataFrame:
    """Legend lines of every spec: ``spec_name, line_no, start_col, end_col, label``.

    Every line, header or body, is tried against the spec's pattern. A label
    seen before in the same spec gets the suffix ``.1``, the next copy
    ``.2``, in line order.
    """
    specs = specs
    state = specs.where(is_state_spec() & F.col("line").rlike(STATE_LEGEND)).select(
        "spec_name", "line_no",
        F.regexp_extract("line", STATE_LEGEND, 1).cast("int").alias("start_col"),
        F.regexp_extract("line", STATE_LEGEND, 2).cast("int").alias("end_col"),
        F.trim(F.regexp_extract("line", STATE_LEGEND, 3)).alias("label"),
    )
    first = F.regexp_extract("line", NATIONAL_LEGEND, 1)
    national = (
        specs.where(is_national_spec() & F.col("line").rlike(NATIONAL_LEGEND))
        .select(
            "spec_name", "line_no",
            F.when(first != "", first).otherwise(F.regexp_extract("line", NATIONAL_LEGEND, 2)).cast("int").alias("start_col"),
            F.regexp_extract("line", NATIONAL_LEGEND, 2).cast("int").alias("end_col"),
            F.trim(F.regexp_extract("line", NATIONAL_LEGEND, 3)).alias("label"),
        )
        .where(F.col("label") != "")
    )
    legend = state.unionByName(national)
    copy_no = F.row_number().over(Window.partitionBy("spec_name", "label").orderBy("line_no")) - 1
    return legend.withColumn(
        "label", F.when(copy_no > 0, F.concat("label", F.lit("."), copy_no.cast("string"))).otherwise(F.col("label"))
    ).select("spec_name", F.col("line_no").cast("int").alias("line_no"), "start_col", "end_col", "label")


def body_lines(specs: DataFrame) -> DataFrame:
    """Non-blank lines after the header of each spec."""
    header = F.when(is_state_spec(), F.lit(STATE_HEADER_LINES)).otherwise(F.lit(NATIONAL_HEADER_LINES))
    return specs.where(
        (is_state_spec() | is_national_spec()) & (F.col("line_no") > header) & (F.trim("line") != "")
    )


def cut(line: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """Text in the inclusive 1-based positions [start, end], trimmed; null when empty."""
    value = F.trim(F.substring(line, start, end - start + 1))
    return F.when(value != "", value)


def layout_catalog(specs: DataFrame, legend: DataFrame | None = None) -> DataFrame:
    """Every body line cut into its legend's fields: ``spec_name, line_no, field, value``.

    The legend has a few rows per spec and specs do not grow with the data,
    so it is broadcast to the body lines.
    """
    legend = legend if legend is not None else layout_legend(specs)
    fields = legend.select("spec_name", F.col("label").alias("field"), "start_col", "end_col")
    body = body_lines(specs).select("spec_name", "line_no", "line")
    return body.join(F.broadcast(fields), "spec_name").select(
        "spec_name", F.col("line_no").cast("int").alias("line_no"), "field",
        cut(F.col("line"), F.col("start_col"), F.col("end_col")).alias("value"),
    )


def catalog_wide(catalog: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per body line with the named fields as columns (``{output: field}``)."""
    return catalog.groupBy("spec_name", "line_no").agg(
        *[F.max(F.when(F.col("field") == field, F.col("value"))).alias(out) for out, field in fields.items()]
    )


STATE_VARIABLES_SCHEMA = StructType(
    [StructField("spec_name", StringType()), StructField("var_no", IntegerType()),
     StructField("variable", StringType()), StructField("start_col", IntegerType()),
     StructField("end_col", IntegerType())]
)


def state_variables(specs: DataFrame) -> DataFrame:
    """Variables of every state spec: ``spec_name, var_no, variable, start_col, end_col``."""
    wide = catalog_wide(
        layout_catalog(specs.where(is_state_spec())),
        {"variable": VARIABLE_NAME, "start": START_COLUMN, "end": END_COLUMN},
    )
    vars_ = wide.where(F.col("variable").isNotNull()).select(
        "spec_name", "line_no", "variable",
        F.col("start").try_cast("int").alias("start_col"), F.col("end").try_cast("int").alias("end_col"),
    )
    return vars_.withColumn(
        "var_no", F.row_number().over(Window.partitionBy("spec_name").orderBy("line_no")).cast("int")
    ).select("spec_name", "var_no", "variable", "start_col", "end_col")


def make_unique(names: list[str]) -> list[str]:
    """Suffix repeated names ``.1``, ``.2``, ... in order, skipping suffixes already in use."""
    seen = set(names)
    counts: dict[str, int] = {}
    out: list[str] = []
    first_use: set[str] = set()
    for name in names:
        if name not in first_use:
            first_use.add(name)
            out.append(name)
            continue
        k = counts.get(name, 1)
        while f"{name}.{k}" in seen:
            k += 1
        candidate = f"{name}.{k}"
        counts[name] = k + 1
        seen.add(candidate)
        out.append(candidate)
    return out


def unique_names(names: DataFrame, group: str = "spec_name", order: str = "line_no", name: str = "name") -> DataFrame:
    """Make names unique within each group, in order, as :func:`make_unique` does.

    The first use of a name keeps it; its k-th repeat takes ``name.j`` for the
    k-th smallest j >= 1 such that ``name.j`` is not already a name of the
    group. Suffixes of different names can never collide, so each name's
    free suffixes are found on its own: candidates j run from 1 to (repeats +
    existing ``name.<digits>`` entries), the taken ones are removed with an
    anti-join, and the k-th remaining one is paired with the k-th repeat.
    Every table here has at most a few rows per name of the group.
    Returns ``group, position, column_name`` with ``position`` counting from 1.
    """
    ranked = names.select(
        group, order, F.coalesce(F.col(name), F.lit("NA")).alias("_name")
    ).withColumns(
        {
            "position": F.row_number().over(Window.partitionBy(group).orderBy(order)).cast("int"),
            "_k": (F.row_number().over(Window.partitionBy(group, "_name").orderBy(order)) - 1).cast("int"),
        }
    )
    taken = ranked.select(group, F.col("_name").alias("_candidate"))
    suffixed = ranked.select(
        group, F.regexp_extract("_name", r"^(.*)\.\d+$", 1).alias("_base")
    ).where(F.col("_base") != "").groupBy(group, "_base").agg(F.count(F.lit(1)).alias("_blocked"))
    repeats = ranked.groupBy(group, "_name").agg(F.max("_k").alias("_repeats")).where(F.col("_repeats") > 0)
    candidates = (
        repeats.join(suffixed, (repeats[group] == suffixed[group]) & (F.col("_name") == F.col("_base")), "left")
        .select(repeats[group].alias(group), "_name",
                F.explode(F.sequence(F.lit(1), F.col("_repeats") + F.coalesce("_blocked", F.lit(0)))).alias("_j"))
        .withColumn("_candidate", F.concat("_name", F.lit("."), F.col("_j").cast("string")))
        .join(taken, [group, "_candidate"], "left_anti")
        .withColumn("_k", F.row_number().over(Window.partitionBy(group, "_name").orderBy("_j")).cast("int"))
    )
    return ranked.join(candidates.select(group, "_name", "_k", "_candidate"), [group, "_name", "_k"], "left").select(
        group, "position",
        F.when(F.col("_k") == 0, F.col("_name")).otherwise(F.col("_candidate")).alias("column_name"),
    )


def national_name_rows(specs: DataFrame) -> DataFrame:
    """``spec_name, line_no, name`` of every national spec body line, before uniqueness.

    Names come from the element label, or from the element number when the
    spec has no label field; a spec with neither a label nor an element name
    field raises ``ValueError``.
    """
    national = specs.where(is_national_spec())
    legend = layout_legend(national)
    fields = legend.groupBy("spec_name").agg(
        F.max((F.col("label") == ELEMENT_LABEL).cast("int")).alias("has_label"),
        F.max((F.col("label") == ELEMENT_NAME).cast("int")).alias("has_name"),
    )
    broken = [r[0] for r in fields.where((F.col("has_label") == 0) & (F.col("has_name") == 0)).select("spec_name").collect()]
    if broken:
        raise ValueError(f"layout specs lack both '{ELEMENT_LABEL}' and '{ELEMENT_NAME}': {broken}")
    catalog = layout_catalog(national, legend)
    chosen = catalog.join(F.broadcast(fields), "spec_name").where(
        ((F.col("has_label") == 1) & (F.col("field") == ELEMENT_LABEL))
        | ((F.col("has_label") == 0) & (F.col("field") == ELEMENT_NUMBER))
    )
    return chosen.select("spec_name", "line_no", F.col("value").alias("name"))


def national_column_names(specs: DataFrame) -> DataFrame:
    """Ordered, unique CSV column names of each national spec: ``spec_name, position, column_name``.

    Repeated names get ``.1``, ``.2`` suffixes as in :func:`unique_names`.
    """
    return unique_names(national_name_rows(specs))


def collect_column_names(specs: DataFrame) -> dict[str, list[str]]:
    """Unique column names per national spec, gathered for building a ``select``.

    A spec lists at most a few hundred elements and specs do not grow with
    the deliveries, so the rows are collected once and made unique with
    :func:`make_unique`, which gives the same names as
    :func:`national_column_names`.
    """
    by_spec: dict[str, list[tuple[int, str]]] = {}
    for r in national_name_rows(specs).collect():
        by_spec.setdefault(r["spec_name"], []).append((r["line_no"], r["name"] if r["name"] is not None else "NA"))
    return {spec: make_unique([n for _, n in sorted(rows)]) for spec, rows in by_spec.items()}


def layout_drift(specs: DataFrame) -> DataFrame:
    """How each state layout family changes across periods, per variable.

    ``family`` is STATE_SOURCE; periods order by their first four digits, then
    as text. One row per family and variable with the number of periods
    listing it, its first and last period, and its distinct (start, end)
    positions.
    """
    state = specs.where(is_state_spec() & F.col("spec_name").rlike(r"^[^_]+_[^_]+_[^_]+_CORE\.loc$"))
    vars_ = state_variables(state)
    parts = F.split(F.regexp_replace("spec_name", r"_CORE\.loc$", ""), "_")
    tagged = vars_.select(
        F.concat_ws("_", parts.getItem(0), parts.getItem(1)).alias("family"),
        parts.getItem(2).alias("period"),
        "variable", "start_col", "end_col",
    )
    period_key = F.struct(F.regexp_extract("period", r"(\d{4})", 1).alias("y"), F.col("period").alias("p"))
    return tagged.groupBy("family", "variable").agg(
        F.count_distinct("period").cast("int").alias("n_periods"),
        F.min(period_key)["p"].alias("first_period"),
        F.max(period_key)["p"].alias("last_period"),
        F.count_distinct(F.struct("start_col", "end_col")).cast("int").alias("n_positions"),
    )
