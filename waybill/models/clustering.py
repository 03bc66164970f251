"""Shared k-means training helper."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from waybill.scratch import cached


def fit_best_kmeans(df: DataFrame, k: int, num_runs: int = 3) -> KMeansModel:
    """Fit k-means on the ``features`` column with several seeds and return the lowest-cost model.

    Multiple runs guard against poor local optima. Fewer than k distinct points yield fewer
    clusters, a case that only Spark's row solver handles.
    """
    with cached(df.select("features")) as features:
        models = [
            KMeans(k=k, seed=seed, tol=0.01, solver="row").fit(features)
            for seed in range(num_runs)
        ]
    return min(models, key=lambda model: model.summary.trainingCost)
