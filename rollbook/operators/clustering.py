"""K-means clustering in a few passes over the data.

Most iterations of Lloyd's algorithm only find approximate centroid positions. Those run on a
coarse grid of bounded size, so few passes over the full dataset are needed. The result doesn't
depend on how the rows are partitioned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollbook.runtime import create_small_df

# Grid extent in standard deviations on either side of the mean, and the maximum cell count.
GRID_EXTENT = 4
MAX_GRID_CELLS = 30_000
GRID_RESTARTS = 8

MAX_ITERATIONS = 100

# Clustering has converged once at most this fraction of the rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

Centroids = dict[int, Sequence[float]]


@dataclass(frozen=True)
class ClusteringResult:
    """The rows labelled with their `segment`, and each segment's size and standardized centroid."""

    rows: DataFrame
    segments: DataFrame


def k_means(df: DataFrame, features: Mapping[str, Column], k: int) -> ClusteringResult:
    """Cluster the rows by their features, each standardized to zero mean and unit variance.

    Segments are numbered from 1, largest first. There are k segments if there are at least k
    distinct points. Features must be finite. `df` is read several times, so materialize it first.
    """
    feature_cols = [f"_axis_{index}" for index in range(len(features))]
    df_scaled = _standardize(
        df.withColumns(dict(zip(feature_cols, features.values(), strict=True))),
        feature_cols,
    )
    centroids, clusters = _refine_centroids(
        df_scaled, feature_cols, _fit_grid_centroids(df_scaled, feature_cols, k), k
    )

    ranked = list(enumerate(sorted(clusters, key=lambda c: (-c.size, c.mean)), start=1))
    segment = _nearest_centroid(
        feature_cols, centroids, {cluster.centre: rank for rank, cluster in ranked}
    )
    mean_fields = ", ".join(f"mean_{name} double" for name in features)
    return ClusteringResult(
        df_scaled.withColumn("segment", segment).drop(*feature_cols),
        create_small_df(
            df.sparkSession,
            [(rank, cluster.size, *cluster.mean) for rank, cluster in ranked],
            f"segment int, size bigint, {mean_fields}",
        ),
    )


def _standardize(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    stats = df.selectExpr(
        *(
            f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0)) AS {c}"
            for c in feature_cols
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(feature_cols, stats, strict=True)
        }
    )


def _mean_point(feature_cols: Sequence[str]) -> Column:
    return F.array(*map(F.avg, feature_cols)).alias("mean")


def _nearest_centroid(
    feature_cols: Sequence[str],
    centroids: Centroids,
    labels: Mapping[int, int] | None = None,
) -> Column:
    """Return the id of the nearest centroid, or its entry in `labels`. Ties go to the lowest id."""
    if not centroids:
        return F.lit(None).cast("int")
    candidates = []
    for cluster_id, centroid in centroids.items():
        diffs = [
            f"({name} - ({value!r}D))"
            for name, value in zip(feature_cols, centroid, strict=True)
        ]
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        label = labels.get(cluster_id, 0) if labels else cluster_id
        candidates.append(
            f"named_struct('distance', {distance}, 'number', {cluster_id}, 'name', {label})"
        )
    return F.expr(f"array_min(array({', '.join(candidates)})).name")


def _fit_grid_centroids(
    df: DataFrame, feature_cols: Sequence[str], k: int
) -> Centroids:
    """Return the best centroids from several k-means runs on grid cells weighted by row count."""
    num_bins = int(MAX_GRID_CELLS ** (1 / len(feature_cols)))
    bin_template = f"floor(({{}} + {GRID_EXTENT}) * {num_bins} / {2 * GRID_EXTENT})"
    cell_sql = ", ".join(
        f"greatest(0, least({num_bins - 1}, {bin_template.format(c)}))"
        for c in feature_cols
    )
    cells = sorted(
        df.groupBy(F.expr(f"array({cell_sql}) AS cell"))
        .agg(F.count("*").alias("size"), _mean_point(feature_cols))
        .collect()
    )
    if len(cells) <= k:
        return {cluster_id: cell.mean for cluster_id, cell in enumerate(cells)}

    means = np.array([cell.mean for cell in cells])
    weights = np.array([cell.size for cell in cells], dtype=float)
    rng = np.random.default_rng(0)
    inits = (
        rng.choice(means, k, False, weights / weights.sum())
        for _ in range(GRID_RESTARTS)
    )
    _, best = min(
        (_lloyd_on_grid(means, weights, init) for init in inits), key=lambda run: run[0]
    )
    return dict(enumerate(best.tolist()))


def _lloyd_on_grid(
    means: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm and return the sum of squared distances and the centroids."""
    labels = None
    for _ in range(MAX_ITERATIONS):
        distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
        previous_labels = labels
        labels = distances.argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            centroids[label] = np.average(
                means[labels == label], 0, weights[labels == label]
            )
    return float(weights @ distances.min(axis=1)), centroids


def _refine_centroids(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> tuple[Centroids, list[Row]]:
    """Run Lloyd's algorithm on all rows and return the final centroids and cluster statistics."""

    def compute_cluster_stats(new: Centroids, old: Centroids) -> list[Row]:
        return (
            df.withColumns(
                {
                    "_new": _nearest_centroid(feature_cols, new),
                    "_old": _nearest_centroid(feature_cols, old),
                }
            )
            .groupBy(F.col("_new").alias("centre"))
            .agg(
                F.count("*").alias("size"),
                _mean_point(feature_cols),
                F.expr("count_if(_new != _old) AS moved"),
            )
            .collect()
        )

    clusters = compute_cluster_stats(centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        means = {cluster.centre: cluster.mean for cluster in clusters}
        split_centroids = (
            _split_cluster(df, feature_cols, centroids) if 0 < len(clusters) < k else {}
        )
        new_clusters = compute_cluster_stats(means | split_centroids, centroids)
        reassigned = sum(c.moved for c in new_clusters)
        total = sum(c.size for c in new_clusters)
        if not split_centroids and reassigned <= CONVERGENCE_TOLERANCE * total:
            break
        centroids, clusters = means | split_centroids, new_clusters
    return centroids, clusters


def _split_cluster(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> Centroids:
    """Split a cluster using two of its distinct points as centroids. Return {} if none has two."""
    point = F.array(*feature_cols)
    cluster = (
        df.groupBy(_nearest_centroid(feature_cols, centroids).alias("centre"))
        .agg(F.min(point).alias("least"), F.max(point).alias("greatest"))
        .filter("least != greatest")
        .orderBy("centre")
        .first()
    )
    return (
        {cluster.centre: cluster.least, max(centroids) + 1: cluster.greatest}
        if cluster
        else {}
    )
