"""Per-subject regression jobs on meal and panel tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.operators.linear import coefficients_wide, fit_centred_min_norm, linear_predict, simple_regression
from glycoflow.operators.crossval import Model, fold_scores, left_out_fits, linear_model
from glycoflow.plans.classifiers import MAX_TOTAL_CARB, MAX_TOTAL_FAT
from glycoflow.plans.forecasting import FEATURE_SETS
from glycoflow.plans.meals import between_meals_dataset, meal_response_dataset
from glycoflow.plans.panel import contiguous_folds, written_forecast_panel
from glycoflow.plans.study import Study
from glycoflow.session import materialize

PEAK_FEATURES = ["total_carb", "sugar", "protein", "total_fat", "gi", "start_glucose"]
PANEL_MODELS = {
    "ols_bio": ["hr", "eda", "temp", "acc"],
    "ols_all": ["hr", "eda", "temp", "acc", "calorie", "total_carb", "protein", "sugar", "gi", "gl"],
}
CV_FOLDS = 5
RISE_FEATURES = ["total_carb", "sugar", "protein"]
SAME_SCORE = 1e-6  # scores closer than this share tie


def peak_vs_start_regression(study: Study) -> DataFrame:
    d = between_meals_dataset(study, sensors=False).where(
        F.col("max_glu_post_meal").isNotNull() & F.col("glu_at_first_meal").isNotNull()
    )
    return simple_regression(d, ["subject_id"], "max_glu_post_meal", "glu_at_first_meal")


def rise_vs_carbs_regression(study: Study) -> DataFrame:
    d = meal_response_dataset(study, sensors=False).where(F.col("diff_glucose").isNotNull())
    return simple_regression(d, ["subject_id"], "diff_glucose", "total_carb")


def peak_rows(study: Study) -> DataFrame:
    d = meal_response_dataset(study, sensors=False).where(F.col("max_glucose").isNotNull())
    for c in PEAK_FEATURES:
        d = d.where(F.col(c).isNotNull())
    return d


def meal_peak_multiple_regression(study: Study, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else peak_rows(study)
    return fit_centred_min_norm(rows, ["subject_id"], PEAK_FEATURES, "max_glucose")


def linear_predictions(study: Study) -> DataFrame:
    rows = materialize(peak_rows(study))
    coefs = meal_peak_multiple_regression(study, rows)
    wide = coefficients_wide(coefs, ["subject_id"], ["intercept", *PEAK_FEATURES])
    d = linear_predict(rows, wide, ["subject_id"], PEAK_FEATURES)
    return d.select("subject_id", "time_begin", "max_glucose", "predicted", (F.col("max_glucose") - F.col("predicted")).alias("residual"))


def panel_regression_cv(study: Study, k: int = CV_FOLDS) -> DataFrame:
    """Per subject, model and fold: validation mse and the subject's mean fold RMSE (``score``)."""
    panel = contiguous_folds(written_forecast_panel(study).where(F.col("n") >= k), k)
    train = panel.withColumn("_own", F.col("fold")).withColumn(
        "fold", F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("_own")))
    ).drop("_own")
    val_sizes = panel.groupBy("subject_id", "fold").agg(F.count(F.lit(1)).alias("n_val"))
    parts = []
    means = train.groupBy("subject_id", "fold").agg(F.avg("glucose").alias("predicted"))
    mean_pred = panel.join(means, ["subject_id", "fold"], "inner").withColumn("model", F.lit("mean"))
    parts.append(mean_pred.select("subject_id", "fold", "model", "glucose", "predicted"))
    for name, feats in PANEL_MODELS.items():
        coefs = fit_centred_min_norm(train, ["subject_id", "fold"], feats, "glucose")
        wide = coefficients_wide(coefs, ["subject_id", "fold"], ["intercept", *feats])
        pred = linear_predict(panel, wide, ["subject_id", "fold"], feats).withColumn("model", F.lit(name))
        parts.append(pred.select("subject_id", "fold", "model", "glucose", "predicted"))
    d = parts[0]
    for p in parts[1:]:
        d = d.unionByName(p)
    err = d.groupBy("subject_id", "model", "fold").agg(
        F.avg((F.col("predicted") - F.col("glucose")) ** 2).alias("mse")
    )
    score = err.groupBy("subject_id", "model").agg(F.avg(F.sqrt("mse")).alias("score"))
    return err.join(score, ["subject_id", "model"]).join(val_sizes, ["subject_id", "fold"]).select(
        "subject_id", "model", F.col("fold").cast("int"), F.col("n_val").cast("long"), "mse", "score"
    )


def rise_for_unseen_subjects(study: Study, features=RISE_FEATURES) -> DataFrame:
    """How well the glucose rise after a person's meals is predicted by a model fitted on everyone else.

    ``mean_rmse`` is the error when the others' mean rise is the prediction.
    """
    meals = meal_response_dataset(study, sensors=False).where(
        F.col("diff_glucose").isNotNull() & (F.col("total_carb") <= MAX_TOTAL_CARB) & (F.col("total_fat") <= MAX_TOTAL_FAT)
    )
    meals = materialize(meals.select("subject_id", "diff_glucose", *features))
    fits = left_out_fits(meals, "subject_id", features, "diff_glucose")
    predicted = F.col("intercept")
    for i, c in enumerate(features):
        predicted = predicted + F.col("slopes")[i] * F.col(c)
    errors = meals.join(fits, "subject_id").groupBy("subject_id").agg(
        F.first("own").alias("meals"),
        F.first("others").alias("train_meals"),
        F.sqrt(F.avg((predicted - F.col("diff_glucose")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("mean") - F.col("diff_glucose")) ** 2)).alias("mean_rmse"),
    )
    return errors


def compare_feature_sets(study: Study, feature_sets=FEATURE_SETS, model: Model = linear_model, k: int = CV_FOLDS) -> DataFrame:
    """Per subject, the cross-validated error of a glucose model on each set of panel columns; ``best`` marks the lowest.

    The study's subjects are the cohort. ``model`` takes features and target and returns a prediction function.
    """
    panel = contiguous_folds(written_forecast_panel(study).where(F.col("n") >= k), k)
    scores = fold_scores(panel, feature_sets, model)
    lowest = F.min("score").over(Window.partitionBy("subject_id"))
    return scores.withColumn("best", F.col("score") <= lowest * (1 + SAME_SCORE))


def compare_feature_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasting feature sets for the subjects whose food clock was right."""
    cohort = Study(spark, data_dir).raw.subjects.where("food_clock_offset_days = 0")
    return compare_feature_sets(Study(spark, data_dir, subjects=cohort.select("subject_id")))


def _job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Study(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


peak_vs_start_regression_job = _job(peak_vs_start_regression)
rise_vs_carbs_regression_job = _job(rise_vs_carbs_regression)
meal_peak_multiple_regression_job = _job(meal_peak_multiple_regression)
linear_predictions_job = _job(linear_predictions)
rise_for_unseen_subjects_job = _job(rise_for_unseen_subjects)
panel_regression_cv_job = _job(panel_regression_cv)
