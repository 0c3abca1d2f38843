"""Behavioural user segmentation using clustering instead of fixed quintile rules."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log, log1p

from settlebook.cluster.concurrency import run_concurrently
from settlebook.cluster.scratch import checkpoint
from settlebook.operators.users import user_metrics


def user_behaviour_clusters(
    transactions: DataFrame,
    as_of: datetime | None = None,
    n_clusters: int = 5,
    n_init: int = 3,
) -> DataFrame:
    """Return each user's recency, frequency, spend and k-means cluster ID.

    Frequency and spend are long-tailed, so they are log-transformed. All three are standardised.
    K-means finds only a local optimum, so the lowest-cost model of ``n_init`` runs is used.
    """
    columns = ["user_id", "frequency", "monetary", "recency_days"]
    users = checkpoint(user_metrics(transactions, as_of).select(columns))
    if users.isEmpty():
        return users.withColumn("cluster_no", lit(0))

    spend = greatest("monetary", lit(0))
    features = array(col("recency_days").cast("double"), log("frequency"), log1p(spend))
    assembled = users.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters, tol=0.01, maxIter=50, solver="row", predictionCol="cluster_no"
    )
    fit_tasks = [
        partial(k_means.fit, scaled, {k_means.seed: seed}) for seed in range(n_init)
    ]
    models = run_concurrently(users.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*columns, "cluster_no")
