"""High-glucose meal classifiers: training table, pooled and per-subject logistic fits, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.operators.evaluation import auc, confusion, roc_points, youden
from glycoflow.operators.logistic import fit_logistic_by_key, fit_logistic_pooled
from glycoflow.operators.sequence import number_rows
from glycoflow.plans.meals import meal_response_dataset
from glycoflow.plans.study import Study
from glycoflow.session import materialize
from glycoflow.sources.food import MAX_TOTAL_CARB, MAX_TOTAL_FAT

# Feature sets of the four classifiers and their probability cutoffs.
MODELS = {
    0: ["total_carb"],
    1: ["total_carb", "gi"],
    2: ["total_carb", "sugar", "protein", "total_fat"],
    3: ["total_carb", "gi", "start_glucose"],
}
CUTOFFS = {0: 0.42, 1: 0.35, 2: 0.30, 3: 0.44}
TEST_SHARE = 0.2
SPLIT_SEED = 435
TRAINING_COLUMNS = [
    "subject_id", "time_begin", "total_carb", "sugar", "protein", "total_fat", "gi", "start_glucose",
    "max_glucose", "threshold", "high_glucose", "gender", "hba1c", "split",
]
_HASH_BLOCK = 1 << 54


def stratified_split(df: DataFrame, label: str, key, share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``ceil(share * n)`` rows of each label value are 'test', chosen by a seeded hash.

    The rank by hash is computed from per-block counts of the hash range, so the
    split is exact, repeatable and independent of partitioning, and no label
    value is sorted in one task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    d = df.withColumn("_h", h)
    d = number_rows(d, [label], "_h", _HASH_BLOCK, pos_col="_rank", tie_cols=list(key))
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    d = d.join(sizes, label, "left")
    split = F.when(F.col("_rank") <= F.ceil(F.col("_n") * F.lit(share)), F.lit("test")).otherwise(F.lit("train"))
    return d.withColumn("split", split).drop("_h", "_rank", "_n")


def classifier_training_table(study: Study) -> DataFrame:
    """Meals labelled at each subject's 95th glucose percentile, cleaned and split."""
    thresholds = study.readings.groupBy("subject_id").agg(F.percentile("glucose", 0.95).alias("threshold"))
    d = meal_response_dataset(study, hours=2.0, thresholds=thresholds, sensors=False)
    d = d.where(
        F.col("max_glucose").isNotNull()
        & (F.col("total_carb") <= MAX_TOTAL_CARB)
        & (F.col("total_fat") <= MAX_TOTAL_FAT)
    )
    d = d.join(study.roster.select("subject_id", "gender", "hba1c"), "subject_id", "left")
    d = stratified_split(d, "high_glucose", ["subject_id", "time_begin"])
    return d.select(*TRAINING_COLUMNS)


def fit_models(training: DataFrame) -> dict[int, tuple[list[float] | None, int]]:
    """Fit the four pooled models on the 'train' rows; coefficients per model (None when not estimable)."""
    train = training.where(F.col("split") == "train")
    return {m: fit_logistic_pooled(train, feats, "high_glucose") for m, feats in MODELS.items()}


def coefficient_table(spark: SparkSession, fits) -> DataFrame:
    rows = []
    for m, (beta, n) in fits.items():
        terms = ["intercept", *MODELS[m]]
        for i, t in enumerate(terms):
            rows.append((m, t, None if beta is None else float(beta[i]), n))
    return spark.createDataFrame(rows, "model int, term string, estimate double, n long")


def score(training: DataFrame, fits, split: str | None) -> DataFrame:
    """Rows of a split (all rows when None) scored by every estimable model: ``model, p, y, cutoff``."""
    d = training if split is None else training.where(F.col("split") == split)
    parts = []
    for m, (beta, _) in fits.items():
        if beta is None:
            continue
        feats = MODELS[m]
        s = d
        for c in feats:
            s = s.where(F.col(c).isNotNull())
        eta = F.lit(beta[0])
        for b, c in zip(beta[1:], feats):
            eta = eta + F.lit(b) * F.col(c)
        parts.append(
            s.select(
                F.lit(m).alias("model"), (1 / (1 + F.exp(-eta))).alias("p"), F.col("high_glucose").alias("y"),
                F.lit(CUTOFFS[m]).alias("cutoff"), "split",
            )
        )
    if not parts:
        return training.sparkSession.createDataFrame([], "model int, p double, y boolean, cutoff double, split string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_probability_grid(spark: SparkSession, fits, model: int = 0, top: int = 300) -> DataFrame:
    beta, _ = fits[model]
    grid = spark.range(0, top + 1).select(F.col("id").cast("double").alias("total_carb"))
    if beta is None:
        return grid.select("total_carb", F.lit(None).cast("double").alias("p"), F.lit(None).cast("boolean").alias("high"))
    p = 1 / (1 + F.exp(-(F.lit(beta[0]) + F.lit(beta[1]) * F.col("total_carb"))))
    return grid.select("total_carb", p.alias("p")).withColumn("high", F.col("p") >= CUTOFFS[model])


def for_every_model(spark: SparkSession, results: DataFrame, fits, splits: tuple[str, ...]) -> DataFrame:
    """One row per model and split: models without an estimate or rows to score have counts 0 and no rates."""
    wanted = spark.createDataFrame([(m, s, CUTOFFS[m]) for m in fits for s in splits], "model int, split string, cutoff double")
    d = wanted.join(results.drop("cutoff"), ["model", "split"], "left")
    return d.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "tn", "fp", "fn", "tp")})


def compare_classifiers(training: DataFrame, fits) -> DataFrame:
    """Per model and split: scored rows, confusion at the model's cutoff, and AUC."""
    out = None
    for split in ("train", "test"):
        s = score(training, fits, split)
        c = confusion(s)
        a = auc(s)
        part = c.join(a, "model", "left").withColumn("split", F.lit(split))
        out = part if out is None else out.unionByName(part)
    out = for_every_model(training.sparkSession, out, fits, ("train", "test"))
    return out.select(
        F.col("model").cast("int"), "split", F.col("n").cast("long"), "tn", "fp", "fn", "tp", "sensitivity",
        "specificity", "auc",
    )


# Jobs.


def classifier_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_training_table(Study(spark, data_dir))


def _training(spark, data_dir):
    """The training table, written once to the checkpoint folder: the fits read it many times."""
    return materialize(classifier_training_table(Study(spark, data_dir)))


def high_glucose_logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficient_table(spark, fit_models(_training(spark, data_dir)))


def subject_logistic_fits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = classifier_training_table(Study(spark, data_dir))
    return fit_logistic_by_key(t, ["subject_id"], ["total_carb"], "high_glucose")


def logistic_probability_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_probability_grid(spark, fit_models(_training(spark, data_dir)))


def high_glucose_roc_job(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    t = _training(spark, data_dir)
    return roc_points(score(t, fit_models(t), split)).select(
        F.col("model").cast("int"), "threshold", "tp", "fp", "tpr", "fpr"
    )


def youden_cutoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _training(spark, data_dir)
    return youden(roc_points(score(t, fit_models(t), "train"))).select(
        F.col("model").cast("int"), "threshold", "j", "tpr", "fpr"
    )


def confusion_metrics_job(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    t = _training(spark, data_dir)
    fits = fit_models(t)
    c = for_every_model(spark, confusion(score(t, fits, split)).withColumn("split", F.lit(split)), fits, (split,))
    return c.select(F.col("model").cast("int"), "cutoff", "tn", "fp", "fn", "tp", "sensitivity", "specificity")


def compare_high_glucose_classifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _training(spark, data_dir)
    return compare_classifiers(t, fit_models(t))


PAIR_FEATURES = ["total_carb", "sugar", "protein", "total_fat", "gi", "start_glucose"]


def meal_feature_class_stats(training: DataFrame, features=PAIR_FEATURES) -> DataFrame:
    """Per label value and feature pair (alphabetical), means, sample deviations and correlation."""
    names = sorted(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    long = training.select(
        "high_glucose",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
                    for a, b in pairs
                ]
            )
        ).alias("_p"),
    ).select("high_glucose", "_p.*")
    long = long.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    g = long.groupBy("high_glucose", "feature_a", "feature_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
        F.var_samp("a").alias("_va"),
        F.var_samp("b").alias("_vb"),
        F.covar_samp("a", "b").alias("_cab"),
    )
    ok = F.col("n") >= 2
    sd_a = F.when(ok, F.sqrt("_va"))
    sd_b = F.when(ok, F.sqrt("_vb"))
    corr = F.when(ok & (F.col("_va") > 0) & (F.col("_vb") > 0),
                  F.try_divide(F.col("_cab"), F.sqrt(F.col("_va")) * F.sqrt(F.col("_vb"))))
    return g.select(
        "high_glucose", "feature_a", "feature_b", "n", "mean_a", "mean_b",
        sd_a.alias("sd_a"), sd_b.alias("sd_b"), corr.alias("corr"),
    )


def meal_feature_class_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_feature_class_stats(classifier_training_table(Study(spark, data_dir)))
