"""Tests that validate the ML models against brute-force results and on holdout years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from filingforge.crosscheck import build_sql
from filingforge.learning import forecasts, peers
from filingforge.models.panel import company_year_panel
from filingforge.session import materialize
from tests.support.compare import assert_same_rows, run_sql

METRIC_COLUMNS = ["net_sales", "profit", "net_assets", "total_assets"]


def expected_panel(data_dir):
    return (
        run_sql(data_dir, build_sql("company_year_panel"))
        .to_pandas()
        .astype(dict.fromkeys(METRIC_COLUMNS, float))
    )


def expected_profiles(data_dir):
    valid = (
        expected_panel(data_dir)
        .dropna(subset=METRIC_COLUMNS)
        .query("net_sales > 0 and total_assets > 0")
    )
    latest = (
        valid.sort_values("fiscal_year")
        .groupby("filer_code")
        .tail(1)
        .set_index("filer_code")
    )
    log_sizes = np.log10(latest[["net_sales", "total_assets"]])
    ratios = [
        (latest.profit / latest.net_sales).clip(-1, 1),
        (latest.net_assets / latest.total_assets).clip(-1, 1),
    ]
    features = pd.concat([log_sizes, *ratios], axis=1)
    return ((features - features.mean()) / features.std(ddof=0)).fillna(
        0
    ), latest.fiscal_year


def get_holdout_examples(data_dir, column, filter_expr):
    current = expected_panel(data_dir).query(filter_expr)[
        ["filer_code", "fiscal_year", column]
    ]
    lagged = current.assign(fiscal_year=current.fiscal_year + 1).rename(
        columns={column: "before"}
    )
    return (
        current.merge(lagged)
        .query("fiscal_year > 2022")
        .set_index(["filer_code", "fiscal_year"])
        .sort_index()
    )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def panel(spark, sample):
    return materialize(company_year_panel(spark, sample))


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_nearest_peers_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    profiles, _ = expected_profiles(data_dir)
    result = peers.nearest_peers(spark, data_dir).toPandas()
    diffs = (
        profiles.loc[result.filer_code].to_numpy()
        - profiles.loc[result.peer_code].to_numpy()
    )
    assert np.allclose(result.distance, np.linalg.norm(diffs, axis=1), atol=1e-9)
    pairwise_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - profiles.to_numpy()[None], axis=2
    )
    ranked = result.pivot(index="filer_code", columns="rank_no", values="distance").loc[
        profiles.index
    ]
    assert np.allclose(ranked, np.sort(pairwise_distances)[:, 1:6], atol=1e-9)


def test_clusters_are_compact_and_converged(spark, large_sample):
    profiles, years = expected_profiles(large_sample)
    result = peers.peer_clusters(spark, large_sample).toPandas().set_index("filer_code")
    assert result.fiscal_year.sort_index().equals(years.sort_index()) and set(
        result.cluster_id
    ) <= set(range(8))

    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.cluster_id).mean()
    assert np.allclose(
        result.distance,
        np.linalg.norm(profiles - centroids.loc[result.cluster_id].to_numpy(), axis=1),
    )
    assert (result.distance**2).sum() <= 0.5 * (profiles**2).sum().sum()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy()[None], axis=2
    ).min(axis=1)
    assert np.isclose(min_distances, result.distance).mean() >= 0.9


def test_clusters_are_independent_of_input_partitioning(panel):
    profiles = peers.build_company_profiles(panel)
    assert_same_rows(
        *(
            peers.cluster_profiles(df, 8)
            for df in (profiles, profiles.repartition(5, "margin"))
        )
    )


def test_identical_companies_have_zero_valued_features_and_one_cluster(panel):
    profiles = peers.build_company_profiles(
        panel.withColumns(dict.fromkeys(METRIC_COLUMNS, lit(7.3))).repartition(3)
    )
    assert_same_rows(
        profiles.select(*peers.FEATURE_EXPRS).distinct(), [(0.0, 0.0, 0.0, 0.0)]
    )
    assert_same_rows(
        peers.cluster_profiles(profiles, 8).select("cluster_id", "distance").distinct(),
        [(0, 0.0)],
    )


def test_fewer_companies_than_clusters_yields_singleton_clusters(panel):
    profiles = peers.build_company_profiles(panel).orderBy("filer_code").limit(3)
    assert_same_rows(
        peers.cluster_profiles(profiles, 8).select("cluster_id", "distance"),
        [(0, 0.0), (1, 0.0), (2, 0.0)],
    )


def test_loss_model_outperforms_prior_year_baseline(spark, large_sample):
    examples = get_holdout_examples(large_sample, "profit", "profit.notna()")
    forecast = forecasts.loss_forecast(spark, large_sample)
    result = forecast.toPandas().set_index(["filer_code", "fiscal_year"]).sort_index()
    assert (
        result.is_loss.equals((examples.profit < 0).rename("is_loss"))
        and result.loss_probability.between(0, 1).all()
    )
    auc = roc_auc(result.loss_probability, result.is_loss)
    assert auc > roc_auc(examples.before < 0, result.is_loss)
    assert forecast.schema["loss_probability"].metadata["roc_auc"] == pytest.approx(
        auc, abs=0.005
    )


def test_sales_model_outperforms_prior_year_baseline(spark, large_sample):
    examples = get_holdout_examples(large_sample, "net_sales", "net_sales > 0")
    forecast = forecasts.sales_forecast(spark, large_sample)
    result = (
        forecast.toPandas()
        .set_index(["filer_code", "fiscal_year"])
        .sort_index()
        .astype(float)
    )
    assert result.index.equals(examples.index)
    assert np.allclose(
        result[["previous_net_sales", "net_sales"]], examples[["before", "net_sales"]]
    )
    error = np.log(result.predicted_net_sales / result.net_sales).abs().median()
    assert error < np.log(examples.before / examples.net_sales).abs().median()
    assert forecast.schema["predicted_net_sales"].metadata[
        "median_log_error"
    ] == pytest.approx(error, abs=0.001)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_losses, forecasts.forecast_sales]
)
def test_forecast_has_no_leakage_from_target_or_later_years(panel, forecast):
    is_holdout = col("fiscal_year") > 2022
    factors = {"net_sales": 3, "profit": -2, "net_assets": 5}
    perturbed = panel.withColumns(
        {
            name: col(name) * when(is_holdout, factor).otherwise(1)
            for name, factor in factors.items()
        }
    )
    first_year_predictions = [
        forecast(df).predictions.where("fiscal_year = 2023")
        for df in (panel, perturbed)
    ]
    expected, actual = (
        df.toPandas().sort_values("filer_code").iloc[:, -1].to_numpy()
        for df in first_year_predictions
    )
    assert len(expected) > 10 and np.allclose(expected, actual, rtol=1e-6)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_losses, forecasts.forecast_sales]
)
def test_forecast_runs_after_observation_in_same_session(panel, forecast):
    observation = Observation()
    assert (
        panel.observe(observation, count("*").alias("rows")).count()
        == observation.get["rows"]
    )
    predictions, scores = forecast(panel)
    predicted = predictions.toPandas().iloc[:, -1]
    assert scores and predicted.nunique() > 10 and (predicted > 0).all()


def test_forecasts_fall_back_to_defaults_without_training_data(panel):
    losses = forecasts.forecast_losses(panel, last_training_year=1990).predictions
    assert_same_rows(losses.select("loss_probability").distinct(), [(0.5,)])
    sales = forecasts.forecast_sales(panel, last_training_year=1990).predictions
    assert_same_rows(
        sales.selectExpr("predicted_net_sales / previous_net_sales").distinct(),
        [(1.0,)],
    )


@pytest.mark.parametrize(
    "report",
    [
        peers.nearest_peers,
        peers.peer_clusters,
        forecasts.loss_forecast,
        forecasts.sales_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, report):
    assert report(spark, empty).count() == 0
