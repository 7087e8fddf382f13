"""K-means clustering of runs by their world-level results."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull

from landtally.errors import LandtallyError
from landtally.operators.columns import assign_constants
from landtally.operators.means import HEADLINE_NAMES, pivot_headline_indicators
from landtally.storage.workspace import checkpoint
from landtally.vocabulary import WORLD

_MAX_RESTARTS = 20
_MAX_ITERATIONS = 300
# A relative range this small is floating-point error from averaging, not variation between runs.
_SPREAD_TOLERANCE = 1e-13


def cluster_runs(
    facts: DataFrame, num_clusters: int = 4, year: int = 2050
) -> DataFrame:
    """Return each run's world indicators in ``year`` with its k-means ``cluster_id``.

    Indicators are standardised so they carry equal weight, and constant ones are ignored.
    Fewer than ``num_clusters`` clusters are returned only if there are fewer distinct runs: a fit
    that leaves a cluster empty is retried with a new seed.
    """
    world_df = facts.where((col("anyregion") == WORLD) & (col("year") == year))
    runs_df = checkpoint(
        pivot_headline_indicators(world_df.where(isnotnull("allrun")), ["allrun"])
    )
    feature_cols = _find_non_constant_indicators(runs_df)
    num_clusters = runs_df.select(*feature_cols).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return assign_constants(runs_df, cluster_id=0)

    vectors_df = runs_df.withColumn("indicators", array_to_vector(array(*feature_cols)))
    scaler = StandardScaler(inputCol="indicators", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=_MAX_ITERATIONS, tol=1e-9
    )
    for attempt in range(_MAX_RESTARTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(scaled_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(scaled_df).select(*runs_df.columns, "cluster_id")
    raise LandtallyError(f"The runs are too much alike to form {num_clusters} families")


def _find_non_constant_indicators(runs_df: DataFrame) -> list[str]:
    checks = (
        F.max(name) - F.min(name) > _SPREAD_TOLERANCE * F.max(F.abs(name))
        for name in HEADLINE_NAMES
    )
    return [
        name
        for name, varies in zip(HEADLINE_NAMES, runs_df.agg(*checks).first())
        if varies
    ]
