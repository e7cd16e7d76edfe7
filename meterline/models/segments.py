"""Trip segmentation using k-means on standardised distance, duration and fare.

Most iterations run on a fine grid whose cells store the count and mean of their trips. The grid
covers every trip, takes one scan to build and does not depend on partitioning. Lloyd iterations on
the individual trips then refine the centroids until almost no assignments change.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    least,
    lit,
    struct,
    when,
)

from meterline.models.features import filter_usable_trips, variance

Centres = Sequence[Sequence[float]]

_FEATURE_COLUMNS = ("trip_distance", "minutes", "fare")
# At most _CELLS_PER_AXIS ** 3 cells are collected to the driver, regardless of the trip count.
_CELLS_PER_AXIS = 48
_NUM_INITS = 4
_MAX_GRID_ITERATIONS = 200
# Floating-point sums vary slightly with partitioning, so round to keep the result deterministic.
_ROUNDING_DIGITS = 9


def segment_trips(
    trips: DataFrame,
    segments: int = 8,
    seed: int = 0,
    min_stable_fraction: float = 0.995,
) -> DataFrame:
    """Assign each usable trip a ``segment_no``, numbered from 1 by ascending mean fare.

    Iterates until at least ``min_stable_fraction`` of the trips are nearest to their own segment's
    mean. Pass 1 to require full convergence.
    """
    usable_df = filter_usable_trips(trips)
    stats = [
        struct(variance(feature), F.min(feature), F.max(feature))
        for feature in _FEATURE_COLUMNS
    ]
    count, *stats = usable_df.agg(F.count("*"), *stats).first()
    if not count:
        return usable_df.select("trip_id", lit(1).alias("segment_no"))
    scaled_cols, extents = {}, []
    for feature, (feature_var, min_value, max_value) in zip(_FEATURE_COLUMNS, stats):
        scale = round(feature_var**-0.5, _ROUNDING_DIGITS) if feature_var else 0.0
        scaled_cols[feature] = (col(feature) - min_value) * scale
        extents.append((max_value - min_value) * scale or 1.0)
    points = usable_df.withColumns(scaled_cols).select("trip_id", *_FEATURE_COLUMNS)
    centroids = _fit_cells(*_aggregate_grid_cells(points, extents), segments, seed)
    centroids, means = _refine_centres(
        points, centroids, segments, min(min_stable_fraction, 1)
    )
    fare_order = sorted(range(len(centroids)), key=lambda index: means[index][::-1])
    segment_numbers = [fare_order.index(index) + 1 for index in range(len(centroids))]
    assigned_df = _with_nearest_centroid(points, centroids, "nearest")
    return assigned_df.select(
        "trip_id", get(lit(segment_numbers), "nearest").alias("segment_no")
    )


def _aggregate_grid_cells(
    points: DataFrame, extents: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and trip count of each non-empty grid cell."""
    cell_keys = [
        least(floor(col(feature) / extent * _CELLS_PER_AXIS), lit(_CELLS_PER_AXIS - 1))
        for feature, extent in zip(_FEATURE_COLUMNS, extents)
    ]
    # Sum as decimals so the result does not depend on summation order.
    sums = [
        F.sum(col(feature).cast(f"decimal(18,{_ROUNDING_DIGITS})")).cast("double")
        for feature in _FEATURE_COLUMNS
    ]
    cells = np.array(
        sorted(points.groupBy(*cell_keys).agg(*sums, F.count("*")).collect())
    )
    return cells[:, len(cell_keys) : -1] / cells[:, -1:], cells[:, -1]


def _fit_cells(
    cells: np.ndarray, weights: np.ndarray, segments: int, seed: int
) -> Centres:
    """Run weighted k-means from several k-means++ initialisations and return the best centroids."""
    rng, fits = np.random.default_rng(seed), []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum((x - c[:, None]) ** 2 for x, c in zip(cells.T, centroids.T))

    for _ in range(_NUM_INITS):
        centroids, init_weights = cells[:0], weights
        while len(centroids) < segments and init_weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(cells, p=init_weights / init_weights.sum())]
            )
            init_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(_MAX_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=0)
            *sums, sizes = (
                np.bincount(labels, weights * values) for values in (*cells.T, 1)
            )
            previous, centroids = (
                centroids,
                np.array(sums).T[sizes > 0] / sizes[sizes > 0, None],
            )
            if np.array_equal(previous, centroids):
                break
        fits.append(
            (
                weights @ squared_distances(centroids).min(axis=0),
                centroids.round(_ROUNDING_DIGITS).tolist(),
            )
        )
    return min(fits)[1]


def _refine_centres(
    points: DataFrame, centroids: Centres, segments: int, min_stable_fraction: float
) -> tuple[Centres, Centres]:
    """Run Lloyd iterations until enough assignments are stable.

    Returns the centroids and the means of the segments they define.
    """
    previous: Centres | None = None
    while True:
        means, stable_fraction = _lloyd_step(points, centroids, previous or centroids)
        if len(means) < segments and (farthest := _farthest_point(points, centroids)):
            # Reinitialise an empty segment at the trip farthest from its nearest centroid.
            previous, centroids = None, [*means, farthest]
        elif previous and stable_fraction >= min_stable_fraction:
            return previous, centroids
        else:
            previous = centroids if len(means) == len(centroids) else None
            centroids = means


def _lloyd_step(
    points: DataFrame, centroids: Centres, earlier: Centres
) -> tuple[Centres, float]:
    """Return the means of the non-empty segments and the fraction of unchanged assignments."""
    segment_stats = (
        _with_nearest_centroid(
            _with_nearest_centroid(points, earlier, "was"), centroids, "now"
        )
        .groupBy("now")
        .agg(
            F.count("*").alias("trips"),
            count_if(col("was") == col("now")).alias("stayed"),
            array(
                *[
                    F.round(avg(feature), _ROUNDING_DIGITS)
                    for feature in _FEATURE_COLUMNS
                ]
            ).alias("mean"),
        )
        .collect()
    )
    stable_fraction = sum(row["stayed"] for row in segment_stats) / sum(
        row["trips"] for row in segment_stats
    )
    return [row["mean"] for row in sorted(segment_stats)], stable_fraction


def _farthest_point(points: DataFrame, centroids: Centres) -> Sequence[float] | None:
    """Return the point farthest from its centroid, or None if every point coincides with one."""
    candidate = struct("nearest_distance", array(*_FEATURE_COLUMNS))
    distance, point = (
        _with_nearest_centroid(points, centroids, "nearest")
        .agg(F.max(candidate))
        .first()[0]
    )
    return point if distance > 10**-_ROUNDING_DIGITS else None


def _with_nearest_centroid(
    points: DataFrame, centroids: Centres, name: str
) -> DataFrame:
    """Add the nearest centroid's index as ``name`` and squared distance as ``<name>_distance``."""
    distances = {}
    for index, centroid in enumerate(centroids):
        offsets = [
            col(feature) - value for feature, value in zip(_FEATURE_COLUMNS, centroid)
        ]
        distances[f"_distance_{index}"] = sum(offset * offset for offset in offsets)
    min_distance = col(f"{name}_distance")
    nearest = [
        when(col(column) == min_distance, index)
        for index, column in enumerate(distances)
    ]
    return (
        points.withColumns(distances)
        .withColumn(f"{name}_distance", least(*distances, lit(float("inf"))))
        .withColumn(name, coalesce(*nearest))
        .drop(*distances)
    )
