"""Entity archetypes derived by clustering on measures instead of using fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.measures import finite_or_null
from annals.functions.predicates import any_null
from annals.sources.scratch import materialize
from annals.specs import CumulativeSpec

ARCHETYPE_COL = "archetype"
MAX_ITERATIONS = 15


def fit_archetypes(
    facts: DataFrame,
    spec: CumulativeSpec,
    measures: Sequence[str],
    count: int,
    seed: int = 0,
) -> DataFrame:
    """Return each entity's mean measures and its ``archetype``, using k-means on their z-scores.

    Facts with any null measure are ignored. Archetypes are numbered from 0 in ascending order of
    their first measure.
    """
    mean_cols = [f"mean_{measure}" for measure in measures]
    means = materialize(
        facts.filter(~any_null(measures))
        .groupBy(*spec.keys)
        .agg(
            *(F.avg(measure).alias(name) for measure, name in zip(measures, mean_cols))
        )
    )
    values = [finite_or_null(F.col(name)) for name in mean_cols]
    moments = means.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in values)
    ).first()
    z_scores = [
        F.coalesce((value - mean) / stddev, F.lit(0.0))
        for value, (mean, stddev) in zip(values, moments)
        if stddev
    ]
    if not z_scores:
        return means.withColumn(ARCHETYPE_COL, F.lit(0))
    features_df = means.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=count, seed=seed, maxIter=MAX_ITERATIONS).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    archetype = F.get(cluster_ranks, F.col("prediction")).alias(ARCHETYPE_COL)
    return model.transform(features_df).select(*means.columns, archetype)
