"""One-year forecasts of losses and sales.

Each example is a company-year, with features from its industry and prior years only. Models are trained on
examples up to a cut-off year and evaluated on later years against a naive baseline that repeats the previous year.
"""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from filingforge.models.panel import company_year_panel
from filingforge.session import materialize

logger = logging.getLogger(__name__)

LAST_TRAINING_YEAR = 2022
INDUSTRY_BUCKETS = 128

# Sales in the wrong unit look like a 1000x change. Clipping past growth stops these outliers from dominating the fit.
MAX_LOG_GROWTH = 0.3

_PREVIOUS_YEAR_WINDOW = "OVER (PARTITION BY filer_code ORDER BY fiscal_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
_PRIOR_YEARS_WINDOW = "OVER (PARTITION BY filer_code ORDER BY fiscal_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


class Forecast(NamedTuple):
    """Predictions for the held-out years, with evaluation metrics for the model and the naive baseline."""

    predictions: DataFrame
    scores: dict[str, float]


def _clip_sql(expr: str, bound: float) -> str:
    return f"sign({expr}) * least(abs({expr}), {bound}D)"


def _assemble_features(examples: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Add the ``features`` vector. Nulls are imputed with 0, which is neutral for every feature by design."""
    industry_hasher = FeatureHasher(
        numFeatures=INDUSTRY_BUCKETS, inputCols=["industry"], outputCol="industry_flags"
    )
    assembler = VectorAssembler(
        inputCols=[*feature_columns, "industry_flags"], outputCol="features"
    )
    return assembler.transform(
        industry_hasher.transform(materialize(examples.fillna(0.0, feature_columns)))
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the positive-class probability that ``model`` predicts from ``features``.

    ``model.transform`` would send the training summary to the tasks, and the session with it, which Spark cannot
    serialise once any job has used an ``Observation``. This expression captures only the coefficients.
    """
    terms = zip_with(
        vector_to_array("features"),
        lit(model.coefficients.toArray()),
        lambda x, weight: x * weight,
    )
    log_odds = (
        aggregate(terms, lit(0.0), lambda acc, term: acc + term) + model.intercept
    )
    return 1 / (1 + exp(-log_odds))


def forecast_losses(
    panel: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> Forecast:
    """Predict the probability of a loss using logistic regression on past returns, past losses and equity."""
    yearly = panel.selectExpr(
        "*",
        "double(profit < 0) AS label",
        f"{_clip_sql('try_divide(double(profit), abs(double(total_assets)))', 0.2)} AS asset_return",
        f"{_clip_sql('try_divide(double(profit), abs(double(net_sales)))', 0.2)} AS margin",
        f"{_clip_sql('try_divide(double(net_assets), abs(double(total_assets)))', 1)} - 0.5 AS spare_equity",
    )
    feature_exprs = {
        "last_loss": f"max(label) {_PREVIOUS_YEAR_WINDOW}",
        "last_return": f"max(asset_return) {_PREVIOUS_YEAR_WINDOW}",
        "last_margin": f"max(margin) {_PREVIOUS_YEAR_WINDOW}",
        "last_equity": f"max(spare_equity) {_PREVIOUS_YEAR_WINDOW}",
        "loss_share": f"avg(label) {_PRIOR_YEARS_WINDOW}",
        "usual_return": f"avg(asset_return) {_PRIOR_YEARS_WINDOW}",
        "usual_margin": f"avg(margin) {_PRIOR_YEARS_WINDOW}",
    }
    features_df = yearly.selectExpr(
        "filer_code",
        "fiscal_year",
        "industry",
        "label",
        *[f"{expr} AS {name}" for name, expr in feature_exprs.items()],
    )
    examples = _assemble_features(
        features_df.filter("label IS NOT NULL AND last_loss IS NOT NULL"),
        list(feature_exprs),
    )
    is_training = col("fiscal_year") <= last_training_year
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)

    train_count, loss_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < loss_count < train_count:
        model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-3).fit(train_df)
        scored = test_df.withColumn("loss_probability", _predict_probability(model))
    else:
        logger.warning(
            "the training years do not hold both losses and profits; using their smoothed loss rate"
        )
        scored = test_df.withColumn(
            "loss_probability", lit((loss_count + 1) / (train_count + 2))
        )

    scores = {}
    if test_df.selectExpr("min(label) < max(label)").first()[0]:
        for name, column in [
            ("roc_auc", "loss_probability"),
            ("naive_roc_auc", "last_loss"),
        ]:
            scores[name] = BinaryClassificationEvaluator(
                rawPredictionCol=column
            ).evaluate(scored)
    return Forecast(
        scored.selectExpr(
            "filer_code", "fiscal_year", "label = 1 AS is_loss", "loss_probability"
        ),
        scores,
    )


def forecast_sales(
    panel: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    max_log_growth: float = MAX_LOG_GROWTH,
) -> Forecast:
    """Predict next year's sales using ridge regression of log growth on the company's past growth.

    Args:
        max_log_growth: observed log growth is clipped to this magnitude for fitting. No rows are dropped, and the
            predictions are not clipped.
    """
    yearly = (
        panel.filter("net_sales > 0")
        .selectExpr(
            "*", f"max(net_sales) {_PREVIOUS_YEAR_WINDOW} AS previous_net_sales"
        )
        .selectExpr(
            "*",
            f"{_clip_sql('ln(net_sales) - ln(previous_net_sales)', max_log_growth)} AS label",
        )
    )
    feature_exprs = {
        "last_growth": f"max(label) {_PREVIOUS_YEAR_WINDOW}",
        # Adding 2 to the count shrinks the mean of a short history towards zero.
        "usual_growth": f"sum(label) {_PRIOR_YEARS_WINDOW} / (count(label) {_PRIOR_YEARS_WINDOW} + 2)",
    }
    output_columns = ["filer_code", "fiscal_year", "previous_net_sales", "net_sales"]
    features_df = yearly.selectExpr(
        *output_columns,
        "industry",
        "label",
        *[f"{expr} AS {name}" for name, expr in feature_exprs.items()],
    )
    examples = _assemble_features(
        features_df.filter("label IS NOT NULL"), list(feature_exprs)
    )
    is_training = col("fiscal_year") <= last_training_year
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)

    mean_growth, growth_stddev = train_df.selectExpr(
        "avg(label)", "stddev_pop(label)"
    ).first()
    if (growth_stddev or 0) > 1e-6:
        scored = (
            LinearRegression(regParam=0.05 * growth_stddev)
            .fit(train_df)
            .transform(test_df)
        )
    else:
        logger.warning("growth does not vary in the training years; using their mean")
        scored = test_df.withColumn("prediction", lit(mean_growth or 0.0))

    predictions = scored.selectExpr(
        *output_columns, "previous_net_sales * exp(prediction) AS predicted_net_sales"
    )
    error_exprs = [
        f"percentile_approx(abs(ln({column}) - ln(net_sales)), 0.5) AS {name}"
        for name, column in [
            ("median_log_error", "predicted_net_sales"),
            ("naive_log_error", "previous_net_sales"),
        ]
    ]
    scores = predictions.selectExpr(*error_exprs).first().asDict()
    return Forecast(
        predictions,
        {name: score for name, score in scores.items() if score is not None},
    )


def _log_and_attach_metrics(forecast: Forecast, column: str) -> DataFrame:
    """Log the evaluation metrics and attach them as column metadata, so they are saved with the predictions."""
    logger.info("%s on the held-out years: %s", column, forecast.scores)
    return forecast.predictions.withMetadata(column, forecast.scores)


def loss_forecast(
    spark: SparkSession, folder: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict each company's probability of reporting a loss in each year after the training period."""
    panel = company_year_panel(
        spark, folder, ["net_sales", "profit", "net_assets", "total_assets"]
    )
    return _log_and_attach_metrics(
        forecast_losses(panel, last_training_year), "loss_probability"
    )


def sales_forecast(
    spark: SparkSession,
    folder: str,
    last_training_year: int = LAST_TRAINING_YEAR,
    max_log_growth: float = MAX_LOG_GROWTH,
) -> DataFrame:
    """Predict each company's sales one year ahead, for each year after the training period."""
    panel = company_year_panel(spark, folder, ["net_sales"])
    return _log_and_attach_metrics(
        forecast_sales(panel, last_training_year, max_log_growth), "predicted_net_sales"
    )
