"""Landed provider OHLCV exports, one row per text line.

Files differ in header: capitalisation, ``Adj Close`` or ``adj_close``, ``Date`` or
``Datetime``, column order, an optional symbol column. Every data line is matched to the
header of its own file, so cells are read by name, never by position. Symbol, interval and
download date come from the path ``.../interval=<i>/as_of=<date>/<SYMBOL>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import clean_identifier

# Provider columns read from every file, by normalized header name.
CELL_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def _line_text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def header_names(text: Column) -> Column:
    """Header cells lower-cased with spaces turned into underscores, in file order."""
    return F.transform(F.split(text, ",", -1), lambda c: F.regexp_replace(F.lower(c), " ", "_"))


def path_fields(file_path: Column) -> list[Column]:
    return [
        F.regexp_extract(file_path, r"([^/]+)\.csv$", 1).alias("path_symbol"),
        F.regexp_extract(file_path, r"interval=([^/]+)", 1).alias("interval"),
        F.try_to_date(F.regexp_extract(file_path, r"as_of=([^/]+)", 1), "yyyy-MM-dd").alias("as_of"),
    ]


def restrict_files(lines: DataFrame, interval: str | None = None, as_of: str | None = None) -> DataFrame:
    """Keep only lines of files under the given interval and download-date folders.

    The test is a substring of the path, which Spark pushes into the Parquet scan.
    """
    if interval is not None:
        lines = lines.filter(F.col("file_path").contains(f"interval={interval}/"))
    if as_of is not None:
        lines = lines.filter(F.col("file_path").contains(f"as_of={as_of}/"))
    return lines


def newest_files(lines: DataFrame) -> DataFrame:
    """Only the lines of each symbol's file with the latest download date, even if it holds no bars."""
    fields = {c: clean_identifier(F.regexp_extract("file_path", r"([^/]*)\.csv$", 1)) if c == "symbol"
              else F.regexp_extract("file_path", r"as_of=([0-9-]+)/", 1) for c in ("symbol", "as_of")}
    files = lines.select("file_path").distinct().withColumns(fields)
    newest = files.groupBy("symbol").agg(F.max(F.struct("as_of", "file_path"))["file_path"].alias("file_path"))
    return lines.join(newest.select("file_path"), "file_path", "left_semi")


def standardize_headers(lines: DataFrame) -> DataFrame:
    """One row per file: normalized header, time column, optional columns and data lines.

    One aggregation per file, with no join: the header is the text of line 1, the count is
    over the non-blank lines after it.
    """
    text = _line_text(F.col("line"))
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, text)).alias("header_text"),
        F.count_if((F.col("line_no") > 1) & ~_is_blank(text)).alias("data_lines"),
    )
    cols = header_names(F.col("header_text"))
    return per_file.select(
        "file_path",
        cols.alias("columns"),
        F.when(F.array_contains(cols, "datetime"), F.lit("datetime"))
        .when(F.array_contains(cols, "date"), F.lit("date"))
        .alias("time_column"),
        F.coalesce(F.array_contains(cols, "adj_close"), F.lit(False)).alias("has_adjusted_close"),
        F.coalesce(F.array_contains(cols, "symbol"), F.lit(False)).alias("has_symbol_column"),
        F.col("data_lines").cast("bigint"),
    )


def _cell(cells: Column, header: Column, name: str) -> Column:
    position = F.array_position(header, F.lit(name))
    return F.when(position > 0, F.try_element_at(cells, position.cast("int")))


def scan_price_exports(lines: DataFrame) -> DataFrame:
    """One row per non-blank data line with its cells under their header names, as text.

    Lines are joined to their file's header on ``file_path``; one file is bounded in size
    (a trailing year of daily bars or a few sessions of intraday bars), so no join key is hot.
    """
    text = _line_text(F.col("line"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_path", header_names(text).alias("header")
    )
    data = lines.filter((F.col("line_no") > 1) & ~_is_blank(text)).select(
        "file_path", "line_no", F.split(text, ",", -1).alias("cells")
    )
    joined = data.join(headers, "file_path")
    header = F.col("header")
    time_position = F.when(F.array_contains(header, "datetime"), F.array_position(header, "datetime")).otherwise(
        F.array_position(header, "date")
    )
    return joined.select(
        "file_path",
        "line_no",
        *path_fields(F.col("file_path")),
        F.when(time_position > 0, F.try_element_at("cells", time_position.cast("int"))).alias("time_text"),
        *[_cell(F.col("cells"), header, name).alias(f"{name}_text") for name in CELL_COLUMNS],
    )


# The same per-file header summary in DuckDB SQL over a view named export_lines, used by the
# tests as an independent statement of what standardize_headers returns.
STANDARDIZED_HEADERS_SQL = r"""
WITH per_file AS (
  SELECT file_path,
         max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END) AS header_text,
         count(*) FILTER (WHERE line_no > 1
                          AND NOT regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$')) AS data_lines
  FROM export_lines
  GROUP BY file_path
), named AS (
  SELECT file_path, data_lines,
         list_transform(string_split(header_text, ','), lambda x: replace(lower(x), ' ', '_')) AS columns
  FROM per_file
)
SELECT file_path,
       columns,
       CASE WHEN list_contains(columns, 'datetime') THEN 'datetime'
            WHEN list_contains(columns, 'date') THEN 'date' END AS time_column,
       coalesce(list_contains(columns, 'adj_close'), false) AS has_adjusted_close,
       coalesce(list_contains(columns, 'symbol'), false) AS has_symbol_column,
       data_lines
FROM named
"""
