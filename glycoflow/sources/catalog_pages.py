"""Glycemic index catalog rows extracted from stored search-result pages.

Parsing is done with JVM regular expressions on each page: the first table,
its rows after the header row, and the ``<td>`` cells of each row.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

MIN_CELLS = 8
_INT = r"^[+-]?[0-9]+\z"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


@F.pandas_udf(ArrayType(StringType()))
def decode_entities(cells: pd.Series) -> pd.Series:
    """Every named and numeric HTML entity as its character."""
    return cells.map(lambda row: [html.unescape(c) for c in row])


def cell_texts(cells: Column) -> Column:
    """Tags removed, entities decoded, runs of white space collapsed, ends trimmed, in every cell."""
    bare = decode_entities(F.transform(cells, lambda c: F.regexp_replace(c, r"<[^>]*>", "")))
    return F.transform(bare, lambda c: F.trim(F.regexp_replace(c, r"[\s\u00a0]+", " ")))


def as_int(text: Column) -> Column:
    return F.when(text.rlike(_INT), text.try_cast("int"))


def as_double(text: Column) -> Column:
    return F.when(text.rlike(_NUM), text.try_cast("double"))


def catalog_rows(pages: DataFrame) -> DataFrame:
    """One row per data row (8 cells or more) of the first table of every status-200 page."""
    ok = pages.where(F.col("status") == 200).select("page_id", "html")
    table = F.regexp_extract(F.col("html"), r"(?is)<table\b.*?</table>", 0)
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)
    d = ok.select("page_id", F.posexplode(rows).alias("_pos", "_row")).where(F.col("_pos") >= 1)
    cells = F.regexp_extract_all(F.col("_row"), F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1)
    d = d.select("page_id", F.col("_pos").cast("int").alias("row_index"), cell_texts(cells).alias("_c"))
    d = d.where(F.size("_c") >= MIN_CELLS)
    c = F.col("_c")
    return d.select(
        "page_id",
        "row_index",
        c[0].alias("food_name"),
        as_int(c[1]).alias("gi"),
        c[5].alias("serving_size"),
        as_double(c[6]).alias("carb_serving"),
        as_double(c[7]).alias("gl"),
    )
