"""Unpenalised logistic regression: pooled with MLlib, or one small fit per key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newton_logistic(X: np.ndarray, y: np.ndarray, max_iter: int = 100, tol: float = 1e-10):
    """Maximum-likelihood logistic coefficients by Newton steps, or None when the estimate does not exist.

    ``X`` includes the intercept column. The estimate does not exist when only
    one class is present or the classes are separable; both show up as the
    linear predictor separating the classes while the coefficients grow.
    """
    if len(y) == 0 or y.min() == y.max():
        return None
    beta = np.zeros(X.shape[1])
    for _ in range(max_iter):
        eta = X @ beta
        p = 1 / (1 + np.exp(-eta))
        w = p * (1 - p)
        grad = X.T @ (y - p)
        hess = (X * w[:, None]).T @ X
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta = beta + step
        if not np.all(np.isfinite(beta)):
            return None
        if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(beta))):
            break
    eta = X @ beta
    pos, neg = eta[y == 1], eta[y == 0]
    separated = pos.min() >= neg.max()
    if separated or np.max(np.abs(beta)) > 1e6:
        return None
    return beta


def fit_logistic_by_key(df: DataFrame, key: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """One logistic fit per key over rows with no null feature; long ``key..., term, estimate, n``."""
    key = list(key)
    d = df.select(*key, *features, F.col(label).cast("double").alias("_y"))
    for c in features:
        d = d.where(F.col(c).isNotNull())
    d = d.where(F.col("_y").isNotNull())
    key_schema = ", ".join(f"{c} {t}" for c, t in df.select(*key).dtypes)
    terms = ["intercept", *features]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype="float64") for c in features])
        y = pdf["_y"].to_numpy(dtype="float64")
        beta = newton_logistic(X, y)
        base = {c: pdf[c].iloc[0] for c in key}
        est = [None] * len(terms) if beta is None else [float(b) for b in beta]
        return pd.DataFrame([{**base, "term": t, "estimate": e, "n": len(pdf)} for t, e in zip(terms, est)])

    return d.groupBy(*key).applyInPandas(fit, f"{key_schema}, term string, estimate double, n long")


def fit_logistic_pooled(df: DataFrame, features: Sequence[str], label: str) -> tuple[list[float] | None, int]:
    """Pooled maximum-likelihood fit with MLlib; None when the estimate does not exist.

    Uses the binomial-logit generalized linear model, fitted by iteratively
    reweighted least squares: each iteration is one distributed pass that
    reduces the rows to a small weighted normal-equation system.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    d = df.select(*features, F.col(label).cast("double").alias("label"))
    for c in features:
        d = d.where(F.col(c).isNotNull())
    counts = d.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(counts["n"]), float(counts["pos"] or 0)
    if n == 0 or pos == 0 or pos == n:
        return None, n
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(d)
    model = GeneralizedLinearRegression(
        family="binomial", link="logit", regParam=0.0, maxIter=100, tol=1e-12, fitIntercept=True
    ).fit(vec)
    beta = [float(model.intercept), *[float(v) for v in model.coefficients]]
    eta = F.lit(beta[0])
    for b, c in zip(beta[1:], features):
        eta = eta + F.lit(b) * F.col(c)
    margins = d.agg(
        F.min(F.when(F.col("label") == 1, eta)).alias("pos_min"), F.max(F.when(F.col("label") == 0, eta)).alias("neg_max")
    ).first()
    if margins["pos_min"] >= margins["neg_max"]:
        return None, n
    return beta, n


def sigmoid_column(beta: Sequence[float], features: Sequence[str]):
    eta = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], features):
        eta = eta + F.lit(float(b)) * F.col(c)
    return 1 / (1 + F.exp(-eta))
