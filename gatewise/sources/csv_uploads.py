"""Parsing uploaded CSV files stored one text line per row.

Each upload is parsed by its own header (line 0). Everything is expressed with
built-in string and array functions, so parsing runs inside generated code on
the executors; the header table (one row per upload) is joined to the data
lines by upload id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The transaction columns an upload may carry, in output order.
KNOWN_COLUMNS = ["id", "Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]
# Cell texts read as a missing value.
NULL_TOKENS = ["", "NaN", "nan", "NA"]
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
LABEL_PATTERN = r"^[01](\.0)?$"


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def trimmed(text: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def header_names(line: Column) -> Column:
    """Names of a header line: byte-order mark and trailing CR dropped, split on commas, trimmed."""
    clean = F.regexp_replace(strip_cr(line), "^\ufeff", "")
    return F.transform(F.split(clean, ",", -1), trimmed)


def cells_of(line: Column) -> Column:
    """Cells of a data line: split on commas, trimmed, surrounding double quotes removed."""
    return F.transform(F.split(strip_cr(line), ",", -1),
                       lambda s: F.regexp_replace(trimmed(s), '^"(.*)"$', "$1"))


def headers(uploads: DataFrame) -> DataFrame:
    """(upload_id, header array) from line 0 of each upload."""
    return uploads.filter(F.col("line_no") == 0).select("upload_id", header_names(F.col("line")).alias("header")) \
        .dropDuplicates(["upload_id"])


def data_lines(uploads: DataFrame) -> DataFrame:
    """Data lines that count: line_no >= 1, not empty and not a comment."""
    text = strip_cr(F.col("line"))
    return uploads.filter((F.col("line_no") >= 1) & (text != "") & ~text.startswith("#"))


def _cell(name: str) -> Column:
    idx = F.array_position(F.col("header"), name)
    return F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))


def _valid(name: str, cell: Column) -> Column:
    is_null = cell.isin(NULL_TOKENS)
    if name == "Class":
        ok = is_null | cell.rlike(LABEL_PATTERN)
    elif name == "id":
        ok = is_null | cell.rlike(INTEGER_PATTERN)
    else:
        ok = is_null | cell.rlike(NUMBER_PATTERN)
    return cell.isNull() | ok


def _value(name: str, cell: Column) -> Column:
    """Typed value of a cell; NULL for missing tokens (bad lines are dropped by their reason)."""
    present = cell.isNotNull() & ~cell.isin(NULL_TOKENS)
    if name == "id":
        return F.when(present, cell.try_cast("long"))
    if name == "Class":
        return F.when(present, cell.try_cast("double").cast("int"))
    return F.when(present, cell.try_cast("double"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bad_cells() -> Column:
    """Known-column cells (first occurrence of each name) that fail their pattern, as (header, cells) pairs."""
    known = ", ".join(_sql_text(c) for c in KNOWN_COLUMNS)
    nulls = ", ".join(_sql_text(t) for t in NULL_TOKENS)
    # Literal patterns are compiled once; a computed pattern would be compiled per cell.
    ok = (f"(p.header = 'Class' AND p.cells RLIKE {_sql_text(LABEL_PATTERN)}) "
          f"OR (p.header = 'id' AND p.cells RLIKE {_sql_text(INTEGER_PATTERN)}) "
          f"OR (p.header NOT IN ('Class', 'id') AND p.cells RLIKE {_sql_text(NUMBER_PATTERN)})")
    return F.expr(
        f"filter(arrays_zip(header, cells), (p, i) -> array_contains(array({known}), p.header) "
        f"AND array_position(header, p.header) = i + 1 "
        f"AND NOT (p.cells IN ({nulls}) OR {ok}))")


def tag_lines(joined: DataFrame) -> DataFrame:
    """Data lines joined to their ``header``, with a ``reason`` (NULL for good lines) and typed values.

    All cells are validated by one higher-order expression over (name, cell)
    pairs, so the generated code stays small however many columns a file has.
    """
    picked = joined.select("upload_id", "line_no", "line", "header", cells_of(F.col("line")).alias("cells"))
    bad = _bad_cells()
    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
              .when(F.size("cells") != F.size("header"), F.lit("cell_count"))
              .when(F.size(bad) > 0, F.concat(F.lit("bad_value:"), bad[0]["header"])))
    return picked.select("upload_id", "line_no", "line", reason.alias("reason"),
                         *[_value(c, _cell(c)).alias(c) for c in KNOWN_COLUMNS])


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines with a reason)."""
    good = tagged.filter(F.col("reason").isNull()).select("upload_id", "line_no", *KNOWN_COLUMNS)
    bad = tagged.filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason", "line")
    return good, bad


def parse_lines(lines: DataFrame, header_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines with a reason) for data lines joined to their headers."""
    return split_tagged(tag_lines(lines.join(header_table, "upload_id", "left")))


def load_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed transaction rows of every good line, and the quarantine."""
    return parse_lines(data_lines(uploads), headers(uploads))


def schema_report(header_table: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per upload: header width, missing features (feature order), extra names (header order),
    label presence and whether the upload can be scored."""
    feats = F.array(*[F.lit(f) for f in features])
    extra = F.filter("header", lambda h: ~F.array_contains(feats, h) & (h != F.lit(label)))
    missing = F.array_except(feats, F.col("header"))
    return header_table.select(
        "upload_id", F.size("header").cast("int").alias("n_columns"), missing.alias("missing"), extra.alias("extra"),
        F.array_contains("header", label).alias("has_label"), (F.size(missing) == 0).alias("accepted"))
