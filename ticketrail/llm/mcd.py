"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame functions.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit a group's mean and covariance to its closest
points until the determinant stops decreasing. Each step is one aggregation: moments are summed per narrow
distance bin, and the nearest bins are combined. No group's points are ever sorted or collected in one task,
and the estimates stay in a DataFrame regardless of the number of groups.

Every covariance is regularised by adding the identity matrix (Boudt et al., 2020). Scale each feature so that 1
is the smallest meaningful spread; constant features and heavily duplicated points are then handled safely.
"""

import math
from collections.abc import Callable
from functools import partial
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.joins import broadcast_if_small
from ticketrail.storage.workspace import materialize

_BINS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975
# Concentration steps stop once no group's log-determinant decreases by more than this.
_TOLERANCE = 0.05


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-squared quantile with ``dof`` degrees of freedom."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def squared_distance(dimensions: int, point_col: str = "point") -> Column:
    """Return the squared Mahalanobis distance of ``point_col``, using the ``centre`` and ``whitener`` columns."""
    whitened = (
        " + ".join(
            f"whitener[{_packed_index(row, col)}] * ({point_col}[{col}] - centre[{col}])"
            for col in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def fit_mcd(
    points_df: DataFrame,
    dimensions: int,
    *,
    support: float,
    min_points: int,
    max_steps: int = 20,
) -> DataFrame:
    """Fit a robust ``centre`` and ``whitener`` for each ``cohort`` with at least ``min_points`` points.

    ``points_df`` needs a ``cohort`` column and a ``point`` array, and is scanned once per step. The raw estimate uses
    the closest ``support`` fraction of a cohort; the reweighted estimate uses all inliers of the raw one. ``whitener``
    is the inverse Cholesky factor of the covariance, stored as a packed lower triangle in row-major order.
    """
    # Rounding bounds the number of distinct values that an exact median has to count.
    medians = F.array(
        *(F.median(F.rint(F.col("point")[axis] * 4)) / 4 for axis in range(dimensions))
    )
    identity = F.lit(
        [float(row == col) for row, col in _lower_triangle_indices(dimensions)]
    )
    initial_df = points_df.groupBy("cohort").agg(
        F.count("*").alias("size"), medians.alias("centre")
    )
    initial_df = initial_df.withColumns(
        {"whitener": identity, "volume": F.lit(math.inf)}
    )
    estimates_df = materialize(initial_df.filter(F.col("size") >= min_points))
    num_cohorts = estimates_df.count()

    def refit(bin_filter: Column, fraction: float) -> DataFrame:
        hinted_df = broadcast_estimates(estimates_df, dimensions, num_cohorts)
        moments = (
            _aggregate_distance_bins(points_df.join(hinted_df, "cohort"), dimensions)
            .filter(bin_filter)
            .groupBy("cohort")
        )
        sums = [
            F.sum(name).alias(name) for name in ("n", *_moment_expressions(dimensions))
        ]
        return materialize(
            _factorise_covariance(
                moments.agg(F.min("volume").alias("before"), *sums),
                dimensions,
                fraction,
            )
        )

    for _ in range(max_steps):
        estimates_df = refit(F.col("closer") < support * F.col("size"), support)
        if estimates_df.filter(
            F.col("before") - F.col("volume") > _TOLERANCE
        ).isEmpty():
            break
    max_inlier_bin = _distance_bin(
        F.lit(chi_squared_quantile(_REWEIGHTING_QUANTILE, dimensions))
    )
    return refit(F.col("shell") <= max_inlier_bin, _REWEIGHTING_QUANTILE).select(
        "cohort", "centre", "whitener"
    )


def broadcast_estimates(
    estimates_df: DataFrame, dimensions: int, row_count: int
) -> DataFrame:
    """Broadcast the estimates if they are small enough, counting each wide row as ``dimensions`` narrow rows."""
    return broadcast_if_small(estimates_df, row_count * dimensions)


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(row, col) for row in range(dimensions) for col in range(row + 1)]


def _packed_index(row: int, col: int) -> int:
    return row * (row + 1) // 2 + col


def _distance_bin(distance: Column) -> Column:
    return F.floor(_BINS_PER_DOUBLING * F.log2(distance + 0.01))


def _moment_expressions(dimensions: int) -> dict[str, str]:
    first_moments = {f"sum_{axis}": f"point[{axis}]" for axis in range(dimensions)}
    return first_moments | {
        f"sum_{row}_{col}": f"point[{row}] * point[{col}]"
        for row, col in _lower_triangle_indices(dimensions)
    }


def _aggregate_distance_bins(joined_df: DataFrame, dimensions: int) -> DataFrame:
    """Sum moments per cohort and distance bin, adding the cohort ``size`` and the count of ``closer`` points."""
    sums = [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _moment_expressions(dimensions).items()
    ]
    bins = joined_df.groupBy(
        "cohort", _distance_bin(squared_distance(dimensions)).alias("shell")
    )
    cohort_window = Window.partitionBy("cohort")
    return bins.agg(
        F.count("*").alias("n"), F.min("volume").alias("volume"), *sums
    ).withColumns(
        {
            "size": F.sum("n").over(cohort_window),
            "closer": F.sum("n").over(cohort_window.orderBy("shell")) - F.col("n"),
        }
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the correction for a normal covariance estimated from only the closest ``fraction`` of the points."""
    variance = 2 / (9 * (dimensions + 2))
    cutoff = math.cbrt(chi_squared_quantile(fraction, dimensions) / (dimensions + 2))
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cutoff)


def _factorise_covariance(
    moments_df: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Compute ``centre``, ``whitener`` and log-determinant ``volume`` from the moments of the closest ``fraction``."""

    def build_matrix(entry_sql: Callable[[int, int], str]) -> Column:
        return F.expr(
            f"array({', '.join(entry_sql(row, col) for row, col in _lower_triangle_indices(dimensions))})"
        )

    def covariance_sql(row: int, col: int) -> str:
        raw_covariance = f"sum_{row}_{col} / n - sum_{row} * sum_{col} / n / n"
        return f"{_consistency_factor(fraction, dimensions)}D * ({raw_covariance}) + {int(row == col)}"

    def elimination_sql(name: str, pivot: int, row: int, col: int) -> str:
        entry, pivot_row_entry = (
            f"{name}[{_packed_index(max(i, col), min(i, col))}]" for i in (row, pivot)
        )
        needs_update = row > pivot and (
            col > pivot if name == "reduced" else col <= pivot
        )
        return (
            f"{entry} - reduced[{_packed_index(row, pivot)}] / reduced[{_packed_index(pivot, pivot)}] * {pivot_row_entry}"
            if needs_update
            else entry
        )

    centre = F.array(*(F.col(f"sum_{axis}") / F.col("n") for axis in range(dimensions)))
    identity = build_matrix(lambda row, col: f"{int(row == col)}D")
    state_df = moments_df.withColumns(
        {
            "centre": centre,
            "reduced": build_matrix(covariance_sql),
            "whitener": identity,
        }
    )
    # Gaussian elimination leaves the pivots on the diagonal, and turns the identity into the inverse factor.
    for pivot in range(dimensions - 1):
        state_df = state_df.withColumns(
            {
                name: build_matrix(partial(elimination_sql, name, pivot))
                for name in ("reduced", "whitener")
            }
        )
    whitener = build_matrix(
        lambda row, col: f"whitener[{_packed_index(row, col)}] / sqrt(reduced[{_packed_index(row, row)}])"
    )
    log_det = sum(
        F.log(F.col("reduced")[_packed_index(axis, axis)]) for axis in range(dimensions)
    )
    return state_df.select(
        "cohort",
        "before",
        "centre",
        whitener.alias("whitener"),
        log_det.alias("volume"),
    )
