"""Matching free-text food names to a catalog by literal tokens.

A catalog name contains a token only if it contains the token's leading
character gram, so the catalog is indexed by its 1-, 2- and 3-character grams
and each token joins the index on its own leading gram (an equi-join). The
exact, case-insensitive ``contains`` check runs on the candidates. The catalog
is a fixed reference table, so its index is bounded and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters deleted from every token.
TOKEN_DELETE_CHARS = "()'<>"
GRAM = 3


def name_tokens(names: DataFrame, name_col: str = "searched_food") -> DataFrame:
    """``name, position, token``: white-space pieces with ``( ) ' < >`` deleted, empties dropped."""
    pieces = F.transform(F.split(F.col(name_col), r"\s+"), lambda p: F.translate(p, TOKEN_DELETE_CHARS, ""))
    kept = F.filter(pieces, lambda p: p != "")
    return names.select(name_col, F.posexplode(kept).alias("_p", "token")).select(
        name_col, (F.col("_p") + 1).cast("int").alias("position"), "token"
    )


def gram_index(catalog: DataFrame, name_col: str = "food_name") -> DataFrame:
    """``(k, gram, catalog_row)`` for every distinct 1..3-character gram of each lower-cased catalog name."""
    low = F.lower(F.col(name_col))
    grams = []
    for k in range(1, GRAM + 1):
        starts = F.when(F.length(low) >= k, F.sequence(F.lit(1), F.length(low) - k + 1)).otherwise(
            F.array().cast("array<int>")
        )
        grams.append(
            catalog.select(
                F.lit(k).alias("k"),
                F.explode(F.filter(F.transform(starts, lambda i: F.substring(low, i, k)), lambda g: F.length(g) == k)).alias("gram"),
                "catalog_row",
            )
        )
    out = grams[0]
    for g in grams[1:]:
        out = out.unionByName(g)
    return out.distinct()


def _contained(tokens: DataFrame, catalog: DataFrame, key, name_col: str) -> DataFrame:
    """``(key..., position, catalog_row)`` for every token contained in a catalog name."""
    t = tokens.select(*key, "position", F.lower(F.col("token")).alias("_tok"))
    t = t.withColumn("k", F.least(F.length("_tok"), F.lit(GRAM))).withColumn("gram", F.substring("_tok", 1, GRAM))
    idx = gram_index(catalog, name_col)
    cat = catalog.select("catalog_row", F.lower(F.col(name_col)).alias("_low"))
    cand = t.join(idx, ["k", "gram"], "inner").join(cat, "catalog_row", "inner")
    return cand.where(F.instr(F.col("_low"), F.col("_tok")) > 0).select(*key, "position", "catalog_row")


def rarest_last(tokens: DataFrame, catalog: DataFrame, key, name_col: str = "food_name") -> DataFrame:
    """Number each key's tokens anew: those found in the most catalog names first, ties by position."""
    key = list(key)
    found = _contained(tokens, catalog, key, name_col).groupBy(*key, "position").agg(F.count_distinct("catalog_row").alias("_names"))
    order = Window.partitionBy(*key).orderBy(F.coalesce("_names", F.lit(0)).desc(), "position")
    counted = tokens.join(found, [*key, "position"], "left").withColumn("_new", F.row_number().over(order))
    return counted.withColumn("position", F.col("_new")).select(*tokens.columns)


def prefix_hits(tokens: DataFrame, catalog: DataFrame, key, name_col: str = "food_name") -> DataFrame:
    """``(key..., catalog_row, prefix)``: how many leading tokens of the key the catalog name contains.

    A catalog row matches the first ``m`` tokens exactly when ``prefix >= m``,
    so every relaxation level of a name is answered by this one table.
    """
    key = list(key)
    hit = _contained(tokens, catalog, key, name_col)
    run = Window.partitionBy(*key, "catalog_row").orderBy("position")
    hit = hit.withColumn("_rn", F.row_number().over(run))
    return hit.where(F.col("position") == F.col("_rn")).groupBy(*key, "catalog_row").agg(
        F.count(F.lit(1)).alias("prefix")
    )


def token_hits(tokens: DataFrame, catalog: DataFrame, key, name_col: str = "food_name") -> DataFrame:
    """Pairs ``(key..., catalog_row)`` where the catalog name contains every token of the key.

    ``tokens`` has the ``key`` columns, ``position`` and ``token``. Matching is
    case-insensitive on lower-cased text and literal.
    """
    key = list(key)
    hit = _contained(tokens, catalog, key, name_col)
    need = tokens.groupBy(*key).agg(F.count_distinct("position").alias("_need"))
    got = hit.groupBy(*key, "catalog_row").agg(F.count_distinct("position").alias("_got"))
    return got.join(need, key, "inner").where(F.col("_got") == F.col("_need")).select(*key, "catalog_row")


def closest_hits(tokens: DataFrame, catalog: DataFrame, key, name_col: str = "food_name") -> DataFrame:
    """``(key..., catalog_row, tokens, found)``: per key, the catalog names that hold the most of its tokens.

    Equal tokens of a key count once, whatever their case. All names that tie are returned; a key without any has no row.
    """
    key = list(key)
    own = tokens.groupBy(*key, F.lower("token").alias("token")).agg(F.min("position").alias("position"))
    held = _contained(own, catalog, key, name_col).groupBy(*key, "catalog_row").agg(F.count("*").alias("found"))
    best = held.groupBy(*key).agg(F.max("found").alias("found"))
    sizes = own.groupBy(*key).agg(F.count("*").alias("tokens"))
    return held.join(best, [*key, "found"], "left_semi").join(sizes, key).select(*key, "catalog_row", "tokens", "found")


def word_set(text) -> F.Column:
    """Lower-cased words of a text (letters and digits), as a distinct array."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def overlap_score(a, b) -> F.Column:
    """Jaccard overlap of the word sets of two texts."""
    wa, wb = word_set(a), word_set(b)
    return F.try_divide(F.size(F.array_intersect(wa, wb)).cast("double"), F.size(F.array_union(wa, wb)))
