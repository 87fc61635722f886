"""Find financially similar companies, regardless of industry label."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, stddev_pop, struct

from filingforge.models.panel import build_year_panel
from filingforge.operators.groups import max_row_per_group
from filingforge.operators.neighbours import nearest_neighbours
from filingforge.session import materialize, checkpoint_partitions
from filingforge.sources.tables import read_tables

PROFILE_METRICS = ["net_sales", "profit", "net_assets", "total_assets"]
FEATURE_EXPRS = {
    "sales_size": "log10(net_sales)",
    "asset_size": "log10(total_assets)",
    "margin": "greatest(-1D, least(1D, double(profit) / double(net_sales)))",
    "equity_share": "greatest(-1D, least(1D, double(net_assets) / double(total_assets)))",
}

CLUSTER_SEED = 7
PROFILES_PER_PARTITION = 50_000


def build_company_profiles(panel: DataFrame) -> DataFrame:
    """Return each company's standardised ``FEATURE_EXPRS`` for the latest year in which all are available."""
    valid_df = panel.filter(
        "net_sales > 0 AND total_assets > 0 AND profit IS NOT NULL AND net_assets IS NOT NULL"
    )
    features = [F.expr(f"{expr} AS {name}") for name, expr in FEATURE_EXPRS.items()]
    latest = materialize(
        max_row_per_group(valid_df, ["filer_code"], ["fiscal_year", *features])
    )
    feature_stats = latest.select(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURE_EXPRS]
    ).first()
    return latest.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_EXPRS, feature_stats)
        }
    )


def find_peers(profiles: DataFrame, count: int) -> DataFrame:
    """Return each company's ``count`` nearest neighbours by exact Euclidean distance between profiles."""
    neighbours = nearest_neighbours(
        profiles.withColumnRenamed("filer_code", "id"), list(FEATURE_EXPRS), count
    )
    return neighbours.toDF("filer_code", "rank_no", "peer_code", "distance")


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign each company to one of at most ``clusters`` k-means clusters, with its distance to the centroid."""
    company_count = profiles.count()
    # k-means samples its initial centroids per partition. Partitioning and sorting based on the data alone
    # makes the result reproducible on any Spark cluster.
    features_df = checkpoint_partitions(
        profiles.repartition(1 + company_count // PROFILES_PER_PARTITION, "filer_code")
        .sortWithinPartitions("filer_code")
        .withColumn("features", array_to_vector(array(*FEATURE_EXPRS)))
    )
    if company_count == 0:
        assignments = features_df.withColumn("cluster_id", lit(0))
    else:
        # The default block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=clusters,
            seed=CLUSTER_SEED,
            maxIter=40,
            tol=0.02,
            solver="row",
            predictionCol="cluster_id",
        )
        assignments = k_means.fit(features_df).transform(features_df)
    # One row per cluster, so small enough to broadcast.
    centroids = assignments.groupBy("cluster_id").agg(
        *[avg(name).alias(f"mean_{name}") for name in FEATURE_EXPRS]
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURE_EXPRS
    )
    return assignments.join(broadcast(centroids), "cluster_id").selectExpr(
        "filer_code",
        "fiscal_year",
        "cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )


def _load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    return build_company_profiles(build_year_panel(*tables, PROFILE_METRICS))


def nearest_peers(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return each company's most similar peers by size, margin and equity."""
    return find_peers(_load_profiles(spark, folder), count)


def peer_clusters(spark: SparkSession, folder: str, clusters: int = 8) -> DataFrame:
    """Cluster financially similar companies using k-means."""
    return cluster_profiles(_load_profiles(spark, folder), clusters)
