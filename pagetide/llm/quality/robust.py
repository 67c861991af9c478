"""Minimum covariance determinant (MCD) estimation for many groups at once, using built-in Spark functions.

Each group's estimate is the mean and covariance of its most concentrated subset of points. It is computed with the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the points closest to the current estimate,
then refit on them. Every step scans all points. Tasks pre-aggregate moments into narrow buckets by distance from the
centre, so a group of any size is shuffled as a bounded number of buckets and its points are never sorted.
"""

from collections.abc import Callable, Sequence
from math import inf
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.skew import HotKeys, salted_join
from pagetide.sources.folders import materialize

_SHELLS_PER_DOUBLING = 16
# Stop iterating when no group's log determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.005


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (a squared-distance cutoff) using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    )


def squared_mahalanobis_distance(
    n_dims: int, centre: str = "centre", precision: str = "precision"
) -> Column:
    """Return the squared Mahalanobis distance of the ``n_dims``-dimensional ``point`` column from an estimate."""
    offsets = [f"(point[{i}] - {centre}[{i}])" for i in range(n_dims)]
    terms = [
        f"{1 + (i != j)} * {precision}[{i}][{j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    ]
    return F.expr(f"abs({' + '.join(terms)})")


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Compute the ``centre``, ``precision`` matrix and ``members`` count for each ``cohort`` of ``point`` arrays.

    The estimate uses ``support_fraction`` of the points, so the rest may be arbitrary outliers. ``floors`` are
    per-dimension standard deviations that regularize the covariance, keeping it invertible when most points are
    identical. Iteration starts from the median, with distances scaled by the floors, and stops when the determinants
    converge. The covariance is then rescaled to correct for trimming, so that the median distance matches that of a
    normal distribution. ``points`` is scanned in every step and should be materialized.
    """
    if not 0.5 <= support_fraction <= 1 or min(floors) <= 0:
        raise ValueError("The support must be from 0.5 to 1, and every floor positive.")
    n_dims = len(floors)
    hot_keys = HotKeys.of(points, ["cohort"])
    medians = F.array(
        *[F.percentile_approx(F.col("point")[i], 0.5, 1000) for i in range(n_dims)]
    )
    initial_centres = points.groupBy("cohort").agg(medians.alias("centre"))
    initial_precision = _build_regularized_matrix(
        [1 / floor for floor in floors], lambda i, j: "0"
    )
    initial_columns = {"precision": initial_precision, "log_determinant": F.lit(inf)}
    estimates = materialize(initial_centres.withColumns(initial_columns), "estimates")
    run_c_step = _concentration_step(floors, support_fraction)
    for _ in range(max_steps):
        estimates = materialize(
            run_c_step(salted_join(points, estimates, ["cohort"], hot=hot_keys)),
            "estimates",
        )
        if estimates.filter(
            F.col("log_determinant") < F.col("before") - _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    # The floors already inflate the covariance of low-variance cohorts, so the correction never scales it back down.
    scale = F.greatest(
        F.col("median_distance") / chi_square_quantile(0.5, n_dims), F.lit(1.0)
    )
    precision = F.transform(
        "precision", lambda row: F.transform(row, lambda entry: entry / scale)
    )
    return estimates.select("cohort", "members", "centre", precision.alias("precision"))


def _concentration_step(
    floors: Sequence[float], support_fraction: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a C-step that maps points joined with their current estimates to updated estimates.

    The distance bucket that straddles the support cutoff gets a partial weight.
    """
    n_dims = len(floors)
    moments = {f"m{i}": f"point[{i}]" for i in range(n_dims)}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(n_dims)
    }
    distance = squared_mahalanobis_distance(n_dims)
    distance_bucket = F.expr(
        f"floor(log2(1 + distance) * {_SHELLS_PER_DOUBLING}) AS shell"
    )
    bucket_aggs = [
        F.expr(f"avg({value}) AS {name}")
        for name, value in {"distance": "distance", **moments}.items()
    ]
    window = Window.partitionBy("cohort")
    counts = {
        "members": F.sum("n").over(window),
        "nearer": F.sum("n").over(window.orderBy("shell")) - F.col("n"),
    }
    support_count = F.expr(
        f"greatest(0, least(n, ceil({support_fraction} * members) - nearer))"
    )
    median = F.expr("max(if(2 * nearer < members, distance, NULL)) AS median_distance")
    cohort_aggs = [
        F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments
    ]
    centre = F.array(*[f"m{i}" for i in range(n_dims)]).alias("centre")
    inverse = _invert_matrix(
        _build_regularized_matrix(
            floors, lambda i, j: f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}"
        ),
        n_dims,
    )

    def update_estimates(joined_points: DataFrame) -> DataFrame:
        return (
            joined_points.withColumn("distance", distance)
            .groupBy(
                "cohort", F.col("log_determinant").alias("before"), distance_bucket
            )
            .agg(F.count("*").alias("n"), *bucket_aggs)
            .withColumns(counts)
            .withColumn("taken", support_count)
            .groupBy("cohort", "members", "before")
            .agg(median, *cohort_aggs)
            .select(
                "cohort",
                "members",
                "before",
                "median_distance",
                centre,
                F.inline(F.array(inverse)),
            )
        )

    return update_estimates


def _build_regularized_matrix(
    floors: Sequence[float], entry_sql: Callable[[int, int], str]
) -> Column:
    """Build a matrix from the SQL expressions ``entry_sql(i, j)``, adding the squared floors to the diagonal."""
    indices = range(len(floors))
    rows = [
        ", ".join(f"{entry_sql(i, j)} + {floors[i] ** 2 * (i == j)}D" for j in indices)
        for i in indices
    ]
    return F.array(*[F.expr(f"array({row})") for row in rows])


def _invert_matrix(covariance: Column, n_dims: int) -> Column:
    """Invert a matrix by Gauss-Jordan elimination, returning a struct of ``precision`` and ``log_determinant``."""

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state["precision"][k]
        pivot = pivot_row[k]

        def update_row(row: Column, i: Column) -> Column:
            scaled = F.transform(
                row, lambda entry, j: F.when(j == k, 1.0).otherwise(entry) / pivot
            )
            reduced = F.transform(
                row,
                lambda entry, j: F.when(j == k, -entry / pivot).otherwise(
                    entry - row[k] * pivot_row[j] / pivot
                ),
            )
            return F.when(i == k, scaled).otherwise(reduced)

        return _state(
            F.transform(state["precision"], update_row),
            state["log_determinant"] + F.log(pivot),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)),
        _state(covariance, F.lit(0.0)),
        eliminate,
    )


def _state(matrix: Column, log_determinant: Column) -> Column:
    return F.struct(matrix.alias("precision"), log_determinant.alias("log_determinant"))


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i, n_dims)]
