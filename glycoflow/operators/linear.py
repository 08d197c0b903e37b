"""Least-squares fits per key from distributed moments.

Rows are reduced by Spark to per-key means and centred cross-products; only the
small ``p x p`` systems reach Python, one key per call, on the executors. The
minimum-norm solution comes from the pseudo-inverse, so collinear or constant
features (common in sparse food columns) do not fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pair_name(i: int, j: int) -> str:
    return f"_sxx_{i}_{j}"


def centred_moments(df: DataFrame, key: Sequence[str], features: Sequence[str], target: str) -> DataFrame:
    """Per key: ``n``, feature and target means, and centred cross-product sums (two passes)."""
    key = list(key)
    means = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(features)],
        F.avg(target).alias("_my"),
    )
    d = df.select(*key, *features, target).join(means, key, "inner")
    cx = [F.col(c) - F.col(f"_m_{i}") for i, c in enumerate(features)]
    cy = F.col(target) - F.col("_my")
    sums = [F.sum(cx[i] * cx[j]).alias(_pair_name(i, j)) for i in range(len(features)) for j in range(i, len(features))]
    sums += [F.sum(cx[i] * cy).alias(f"_sxy_{i}") for i in range(len(features))]
    sums += [F.first("_rows").alias("n"), *[F.first(f"_m_{i}").alias(f"_m_{i}") for i in range(len(features))],
             F.first("_my").alias("_my")]
    return d.groupBy(*key).agg(*sums)


def fit_centred_min_norm(df: DataFrame, key: Sequence[str], features: Sequence[str], target: str,
                         intercept_term: str = "intercept") -> DataFrame:
    """Least squares with an intercept: minimum-norm slopes on centred features.

    Returns ``key..., term, estimate, n``; the intercept is ``mean(y) - mean(x) . beta``.
    """
    key = list(key)
    k = len(features)
    mom = centred_moments(df, key, features, target)
    key_schema = ", ".join(f"{c} {t}" for c, t in df.select(*key).dtypes)
    schema = f"{key_schema}, term string, estimate double, n long"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            sxx = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    sxx[i, j] = sxx[j, i] = r[_pair_name(i, j)]
            sxy = np.array([r[f"_sxy_{i}"] for i in range(k)], dtype="float64")
            beta = np.linalg.pinv(sxx) @ sxy if k else np.zeros(0)
            m = np.array([r[f"_m_{i}"] for i in range(k)], dtype="float64")
            b0 = float(r["_my"] - m @ beta)
            base = {c: r[c] for c in key}
            rows.append({**base, "term": intercept_term, "estimate": b0, "n": int(r["n"])})
            for name, b in zip(features, beta):
                rows.append({**base, "term": name, "estimate": float(b), "n": int(r["n"])})
        return pd.DataFrame(rows, columns=[*key, "term", "estimate", "n"])

    return mom.groupBy(*key).applyInPandas(solve, schema)


def coefficients_wide(coefs: DataFrame, key: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Pivot a long coefficient table to one column per term (``b_<term>``)."""
    return coefs.groupBy(*key).pivot("term", list(terms)).agg(F.first("estimate")).select(
        *key, *[F.col(t).alias(f"b_{t}") for t in terms]
    )


def linear_predict(df: DataFrame, wide: DataFrame, key: Sequence[str], features: Sequence[str],
                   intercept_term: str = "intercept", out: str = "predicted") -> DataFrame:
    """Join per-key coefficients and add ``intercept + sum(b * x)``."""
    d = df.join(wide, list(key), "inner")
    pred = F.col(f"b_{intercept_term}")
    for c in features:
        pred = pred + F.col(f"b_{c}") * F.col(c)
    return d.withColumn(out, pred)


def simple_regression(df: DataFrame, key: Sequence[str], y: str, x: str) -> DataFrame:
    """Per key: n, OLS slope and intercept of ``y`` on ``x``, and r2 as the squared correlation."""
    ok = F.col(y).isNotNull() & F.col(x).isNotNull()
    d = df.where(ok)
    g = d.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_icpt"),
        F.var_samp(F.col(x)).alias("_vx"),
        F.var_samp(F.col(y)).alias("_vy"),
        F.covar_samp(F.col(y), F.col(x)).alias("_cxy"),
    )
    valid = (F.col("n") >= 2) & (F.col("_vx") > 0)
    r2 = F.when(valid & (F.col("_vy") > 0), (F.col("_cxy") * F.col("_cxy")) / (F.col("_vx") * F.col("_vy")))
    return g.select(
        *key, "n", F.when(valid, F.col("_slope")).alias("slope"), F.when(valid, F.col("_icpt")).alias("intercept"),
        r2.alias("r2"),
    )
