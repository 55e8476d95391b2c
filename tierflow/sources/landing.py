"""Landing CSV files held as raw lines (one row per physical line).

Line 1 of each file is its header; data lines are matched to header names.
Fields are split with CSV quoting (a field holding a comma or quote is quoted
and inner quotes are doubled) by a regular expression evaluated inside Spark,
so parsing stays in whole-stage generated code.  A trailing carriage return is
removed from every line and a leading byte-order mark from the header.

A data line is *loaded* when it has exactly the header's number of fields,
*blank* when it is empty, and *quarantined* otherwise (junk, truncated lines, stray
quotes and ``TOTAL ROWS,n`` trailers).  Headers reach their data lines through an equi-join
on the file name: adaptive execution broadcasts the header side when it is
small and splits an oversized file's lines when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import source_dir

#: A comma and one CSV field: quoted with doubled inner quotes, or unquoted text.
#: Possessive, so that long quoted fields take no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
TRAILER_PATTERN = r"^TOTAL ROWS,([0-9]+)$"
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_line(col: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(col, r"\r$", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^"(.*)"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def fields_of(line: Column) -> Column:
    """CSV fields of a line, unquoted, as an array of strings."""
    return F.transform(_raw_fields(line), _unquote)


def is_whole(line: Column) -> Column:
    """Whether a line's fields cover all of it, which a stray quote prevents."""
    return F.array_join(_raw_fields(line), ",") == line


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header names (line 1, CR and byte-order mark removed)."""
    h = lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(clean_line(F.col("line")), "^\ufeff", "").alias("header_line")
    )
    return h.select("file_name", fields_of(F.col("header_line")).alias("header"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1) with their fields, their file's header and a
    ``kind``: ``blank``, ``loaded`` or ``quarantined``."""
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", clean_line(F.col("line")).alias("text")
    )
    joined = data.join(headers(lines), "file_name", "left")
    fields = fields_of(F.col("text"))
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when((F.size(fields) == F.size("header")) & is_whole(F.col("text")), F.lit("loaded"))
        .otherwise(F.lit("quarantined"))
    )
    return joined.select("file_name", "line_no", "text", "header", fields.alias("fields"), kind.alias("kind"))


def loaded_records(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Loaded lines as rows with one string column per requested header name
    (NULL when the file's header lacks it, or the field is empty; a name the
    header repeats takes its first field)."""
    loaded = classify_lines(lines).where(F.col("kind") == "loaded")

    def field(name: str) -> Column:
        pos = F.array_position("header", F.lit(name))
        return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))

    cols = [F.nullif(field(n), F.lit("")).alias(n) for n in names]
    return loaded.select("file_name", "line_no", *cols)


def _converts(layout: Sequence[tuple[str, str]]) -> Column:
    """Whether every field of a record that is not empty has its declared type."""
    fails = [F.col(f"`{n}`").isNotNull() & F.col(f"`{n}`").try_cast(t).isNull() for n, t in layout if t != "string"]
    return ~reduce(or_, fails, F.lit(False))


def typed_records(
    lines: DataFrame, layout: Sequence[tuple[str, str]], normalize: bool = True
) -> DataFrame:
    """Loaded lines typed by a declared layout of (header name, type), without those
    that hold a value of another type.  Names are normalised when asked."""
    raw = loaded_records(lines, [n for n, _ in layout]).where(_converts(layout))
    cols = []
    for name, dtype in layout:
        value = F.col(f"`{name}`")
        typed = value if dtype == "string" else value.try_cast(dtype)
        out = name.lower().replace(" ", "_") if normalize else name
        cols.append(typed.alias(out))
    return raw.select(*cols, F.col("file_name").alias("source_file"), source_dir("file_name").alias("_dir"))


def rejected_lines(lines: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """``file_name, line_no, text, reason`` of the non-blank data lines that :func:`typed_records` leaves out."""
    misfits = loaded_records(lines, [n for n, _ in layout]).where(~_converts(layout)).select("file_name", "line_no")
    data = classify_lines(lines).where(F.col("kind") != "blank")
    broken = data.where(F.col("kind") == "quarantined").withColumn("reason", F.lit("fields"))
    mistyped = data.join(misfits, ["file_name", "line_no"]).withColumn("reason", F.lit("type"))
    return broken.unionByName(mistyped).select("file_name", "line_no", "text", "reason")


def reconcile(lines: DataFrame) -> DataFrame:
    """Per file: lines after the header, blank, loaded and quarantined lines, and
    the ``TOTAL ROWS,n`` trailer when it is the last non-empty line."""
    c = classify_lines(lines)
    last_text = F.max_by(F.when(F.col("text") != "", F.col("text")), F.when(F.col("text") != "", F.col("line_no")))
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "loaded").alias("loaded"),
        F.count_if(F.col("kind") == "quarantined").alias("quarantined"),
        last_text.alias("_last"),
    )
    files = lines.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left")
    trailer = F.when(
        F.col("_last").rlike(TRAILER_PATTERN), F.regexp_extract("_last", TRAILER_PATTERN, 1).try_cast("bigint")
    )
    return out.select(
        "file_name",
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in ("lines", "blank", "loaded", "quarantined")],
        trailer.alias("trailer_rows"),
    ).withColumn("trailer_matches", F.col("loaded") == F.col("trailer_rows"))


def _value_rank(v: Column) -> Column:
    """0 int, 1 bigint, 2 double, 3 string."""
    return (
        F.when(v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull(), F.lit(0))
        .when(v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull(), F.lit(1))
        .when(v.rlike(DECIMAL_PATTERN), F.lit(2))
        .otherwise(F.lit(3))
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Per (file, header column): ``int``, ``bigint``, ``double`` or ``string``,
    the narrowest type holding every non-empty value of the loaded lines."""
    loaded = classify_lines(lines).where(F.col("kind") == "loaded")
    cells = loaded.select("file_name", F.posexplode(F.arrays_zip("header", "fields")).alias("pos", "cell"))
    ranked = cells.select(
        "file_name",
        "pos",
        F.col("cell.header").alias("column_name"),
        F.when(F.col("cell.fields") != "", _value_rank(F.col("cell.fields"))).alias("rank"),
    )
    per_col = ranked.groupBy("file_name", "pos", "column_name").agg(F.max("rank").alias("rank"))
    names = headers(lines).select("file_name", F.posexplode("header").alias("pos", "column_name"))
    out = names.join(per_col, ["file_name", "pos", "column_name"], "left")
    type_names = F.array(*[F.lit(t) for t in ("int", "bigint", "double", "string")])
    per_name = out.groupBy("file_name", "column_name").agg(F.max(F.coalesce("rank", F.lit(3))).alias("rank"))
    return per_name.select("file_name", "column_name", F.element_at(type_names, F.col("rank") + 1).alias("inferred_type"))


def header_drift(lines: DataFrame, declared: Sequence[str], sales_name: str = "Sales") -> DataFrame:
    """Per file: whether the declared columns present appear in declared order,
    the extra and missing columns, and whether every non-empty Sales value of the
    loaded lines is a whole number (NULL when there is none)."""
    dec = F.array(*[F.lit(n) for n in declared])
    h = headers(lines)
    in_declared = F.filter("header", lambda x: F.array_contains(dec, x))
    in_header = F.filter(dec, lambda x: F.array_contains(F.col("header"), x))
    cols = h.select(
        "file_name",
        (in_declared == in_header).alias("same_order"),
        F.filter("header", lambda x: ~F.array_contains(dec, x)).alias("extra_columns"),
        F.filter(dec, lambda x: ~F.array_contains(F.col("header"), x)).alias("missing_columns"),
    )
    loaded = classify_lines(lines).where(F.col("kind") == "loaded")
    sales = F.element_at("fields", F.array_position("header", sales_name).cast("int"))
    s = loaded.where(F.array_contains("header", sales_name)).select("file_name", sales.alias("v"))
    whole = s.where(F.col("v") != "").groupBy("file_name").agg(
        F.min(F.col("v").rlike(INT_PATTERN)).alias("sales_whole_only")
    )
    return cols.join(whole, "file_name", "left")
