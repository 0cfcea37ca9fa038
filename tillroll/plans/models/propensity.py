"""Per-visit purchase propensity for target categories, predicted without basket features."""

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.defaults import HOLIDAY_FLAG, NUTRITION_CATEGORIES
from tillroll.functions.dates import SATURDAY, iso_weekday
from tillroll.functions.measures import sum_or_zero, sum_where
from tillroll.functions.text import area_type
from tillroll.operators import require
from tillroll.operators.holdout import split_last_days
from tillroll.plans.baskets.receipts import has_purchase_in
from tillroll.schema import RECEIPT_KEY
from tillroll.storage.scratch import Workspace

_FEATURES = ["location", "area_type", "hour", "buyer", "is_rest_day"]
# Precision of the normal prior (L2 penalty); it keeps the coefficients of rare values near 0.
_PRIOR_PRECISION = 10.0


def predict_purchase_propensity(
    lines: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    holdout_days: int = 28,
) -> DataFrame:
    """Return ``has_target`` and its predicted ``probability`` per receipt in the last ``holdout_days``.

    A logistic regression is trained on earlier receipts; if there are none, the result is empty.
    Features cover store, hour, buyer flags and day type, but not basket contents. Identical examples
    are aggregated into one weighted row, so training size does not scale with the receipt count.
    """
    history, holdout = split_last_days(
        _build_receipt_features(lines, categories), "sale_date", holdout_days
    )
    with Workspace() as workspace:
        training_data = workspace.store(
            history.groupBy(*_FEATURES, "has_target").count()
        )
        visit_count, positive_count = training_data.agg(
            sum_or_zero("count"), sum_where("has_target", "count")
        ).first()
        if 0 < positive_count < visit_count:
            holdout = _fit_logistic_model(
                training_data, visit_count, workspace
            ).transform(_with_feature_terms(holdout))
            probability = vector_to_array(F.col("probability"))[1]
        else:
            holdout = holdout.filter(F.lit(visit_count > 0))
            probability = F.lit(float(positive_count > 0))
    return holdout.select(*RECEIPT_KEY, "has_target", probability.alias("probability"))


def _fit_logistic_model(
    training_data: DataFrame, visit_count: int, workspace: Workspace
) -> PipelineModel:
    # Give every term its own coefficient; the default vocabSize keeps only the most frequent terms.
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    )
    regression = LogisticRegression(
        weightCol="count",
        predictionCol="",
        regParam=_PRIOR_PRECISION / visit_count,
        standardization=False,
        tol=1e-4,
    )
    labelled = _with_feature_terms(training_data).withColumn(
        "label", F.col("has_target").cast("double")
    )
    vectorizer_model, regression_model = (
        Pipeline(stages=[vectorizer, regression]).fit(labelled).stages
    )
    # A newly fitted model references the session through its training summary, and a session with
    # observed metrics is not serializable. Saving and reloading the model drops the summary.
    path = workspace.new_path(training_data.sparkSession)
    regression_model.save(path)
    return PipelineModel([vectorizer_model, LogisticRegressionModel.load(path)])


def _with_feature_terms(visits: DataFrame) -> DataFrame:
    """Add ``terms`` such as "hour=7". Nulls get their own term; the model ignores unseen terms."""
    terms = (
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in _FEATURES
    )
    return visits.withColumn("terms", F.array(*terms))


def _build_receipt_features(lines: DataFrame, categories: Iterable[str]) -> DataFrame:
    # Use checksums of the flags, because min() on a string column forces a sort-based aggregation.
    sex_hash, age_hash = (
        F.zeroifnull(F.min(F.crc32(flag))) for flag in ("buyer_sex", "buyer_age")
    )
    is_holiday = F.max(F.col("holiday_flag").eqNullSafe(HOLIDAY_FLAG))
    return (
        require(lines, *RECEIPT_KEY)
        .groupBy(*RECEIPT_KEY)
        .agg(
            has_purchase_in(categories).alias("has_target"),
            F.min("hour").alias("hour"),
            F.hash(sex_hash, age_hash).alias("buyer"),
            (is_holiday | (iso_weekday("sale_date") >= SATURDAY)).alias("is_rest_day"),
        )
        .select("*", area_type())
    )
