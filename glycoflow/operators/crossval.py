"""Linear models judged on rows they were not fitted on.

``left_out_fits`` fits one model per key on the rows of all other keys, from sums: each
key's own share is taken away from the total. The sums are exact decimals, so this
leaves no rounding residue that collinear or constant features would blow up, and no row is copied.

``fold_scores`` cross-validates any model over folds given as a column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Takes features (rows x columns) and target, and returns the function from features to predictions.
Model = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]]
DIGITS = 6  # decimals kept of each value in exact sums


def linear_model(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Least squares with an intercept; of equally good fits, that with the smallest slopes on centred features."""
    centre, mean = x.mean(axis=0), y.mean()
    slopes = np.linalg.lstsq(x - centre, y - mean, rcond=1e-8)[0] if x.shape[1] else np.zeros(0)
    return lambda new: mean + (new - centre) @ slopes


def fold_scores(panel: DataFrame, feature_sets: Mapping[str, Sequence[str]], model: Model = linear_model, target: str = "glucose") -> DataFrame:
    """``subject_id, feature_set, n, score``: the mean over a subject's folds of the root mean squared error.

    ``panel`` has ``subject_id``, ``fold`` and the columns of all sets. A subject's
    five-minute series (about 105,000 rows a year) is one group; rows are sent once for all sets and folds.
    """
    sets = {name: sorted(columns) for name, columns in feature_sets.items()}
    used = sorted({c for columns in sets.values() for c in columns})

    def evaluate(rows: pd.DataFrame) -> pd.DataFrame:
        fold, y = rows["fold"].to_numpy(), rows[target].to_numpy("float64")
        result = []
        for name, columns in sets.items():
            x = rows[columns].to_numpy("float64")
            errors = []
            for f in np.unique(fold):
                own = fold == f
                predict = model(x[~own], y[~own])
                errors.append(np.sqrt(np.mean((predict(x[own]) - y[own]) ** 2)))
            result.append((rows["subject_id"].iloc[0], name, len(rows), float(np.mean(errors))))
        return pd.DataFrame(result, columns=["subject_id", "feature_set", "n", "score"])

    key = panel.schema["subject_id"].dataType.simpleString()
    needed = panel.select("subject_id", "fold", F.col(target).cast("double").alias(target), *[c for c in used if c != target])
    return needed.groupBy("subject_id").applyInPandas(evaluate, f"subject_id {key}, feature_set string, n long, score double")


def left_out_fits(rows: DataFrame, key: str, features: Sequence[str], target: str) -> DataFrame:
    """Per key, a linear model of ``target`` fitted on the rows of all other keys.

    Returns ``key, own, others`` (row counts), ``intercept``, ``slopes`` (in the order of ``features``) and
    ``mean``, the others' mean target; the last three are null where there are no other rows.
    """
    values = [*features, target]
    exact = rows.select(key, *[F.col(c).cast(f"decimal(18,{DIGITS})").alias(f"v{i}") for i, c in enumerate(values)])
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    sums = [F.sum(f"v{i}").alias(f"s{i}") for i in range(len(values))]
    sums += [F.sum((F.col(f"v{i}") * F.col(f"v{j}")).cast(f"decimal(38,{2 * DIGITS})")).alias(f"p{i}_{j}") for i, j in pairs]
    own = exact.groupBy(key).agg(F.count("*").alias("n"), *sums)
    names = [c for c in own.columns if c != key]
    total = own.agg(*[F.sum(c).alias(c) for c in names]).first()  # one row of sums
    if not total["n"]:
        total = {c: 0 for c in names}
    whole = {c: Decimal(total[c]) for c in names}
    k = len(features)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = []
            for row in batch.to_dict("records"):
                with localcontext() as exactly:
                    exactly.prec = 100
                    left = {c: whole[c] - Decimal(row[c]) for c in names}
                    n = left["n"]
                    if not n:
                        result.append((row[key], row["n"], 0, None, None, None))
                        continue
                    centred = np.zeros((k + 1, k + 1))
                    for i, j in pairs:
                        centred[i, j] = centred[j, i] = float((left[f"p{i}_{j}"] - left[f"s{i}"] * left[f"s{j}"] / n))
                    means = np.array([float(left[f"s{i}"] / n) for i in range(k + 1)])
                slopes = np.linalg.pinv(centred[:k, :k], rcond=1e-12, hermitian=True) @ centred[:k, k]
                result.append((row[key], row["n"], int(n), float(means[k] - means[:k] @ slopes), slopes.tolist(), float(means[k])))
            yield pd.DataFrame(result, columns=[key, "own", "others", "intercept", "slopes", "mean"])

    kind = rows.schema[key].dataType.simpleString()
    return own.mapInPandas(fit, f"{key} {kind}, own long, others long, intercept double, slopes array<double>, mean double")
