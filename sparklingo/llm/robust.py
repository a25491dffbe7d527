"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in pure Spark SQL.

A cohort's estimate is the mean and covariance of the half of its rows with the smallest covariance
determinant, which makes it robust to up to 50% outliers. It is computed with concentration steps
(C-steps; Rousseeuw and Van Driessen, 1999): keep the half closest to the current estimate, then
re-estimate. Two searches run in parallel, one initialised from the medians and one from the
classical estimate, and the result with the smaller determinant is selected.

A C-step avoids sorting rows. It aggregates their moments map-side into narrow distance bins and
keeps the closest bins. Estimates stay in DataFrames, and only counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklingo.operators.joins import skew_join
from sparklingo.session import materialize, scratch_tables

MAX_STEPS = 30
# A search has converged when a step reduces its log-determinant by less than this.
TOLERANCE = 0.01
# Bins per unit of log(1 + squared distance). Even a distance of 1e12 needs fewer than 4,000 bins.
_N_DISTANCE_BINS = 128
_REWEIGHTING_QUANTILE = 0.975
_MAX_BROADCAST_VALUES = 2_000_000


class RobustModel:
    """Robust mean and covariance estimator over feature columns (`x0`, `x1`, etc.) per `cohort`.

    `std_floors` holds one standard deviation per feature, whose square is added to that feature's
    variance. This keeps the covariance non-singular when most rows share a value, and sets the
    scale below which differences are negligible.
    """

    def __init__(self, std_floors: Sequence[float]):
        self._floors = std_floors
        self._axes = range(len(std_floors))
        self._pairs = [(row, column) for row in self._axes for column in range(row + 1)]
        products = (f"x{row} * x{column}" for row, column in self._pairs)
        self._terms = ["1", *(f"x{axis}" for axis in self._axes), *products]

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each `cohort` with its `mean` and its covariance's row-major Cholesky `factor`.

        Includes the standard reweighting step, which refits on all inliers of the raw MCD estimate.
        """
        with scratch_tables(df.sparkSession):
            searches = materialize(self._starts(df), "estimates")
            n_searches = n_active = searches.count()
            for _ in range(MAX_STEPS):
                if not n_active:
                    break
                updated_searches = self._concentrate(
                    df, searches.filter("open"), n_active
                )
                searches = materialize(
                    updated_searches.unionByName(searches.filter("NOT open")),
                    "estimates",
                )
                n_active = searches.filter("open").count()
            rank = F.row_number().over(
                Window.partitionBy("cohort").orderBy("log_det", "search")
            )
            best_estimates = searches.withColumn("place", rank).filter("place = 1")
            cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._floors))
            # Avoid a filter: predicate pushdown would inline the distance as a huge expression.
            inlier_moments = _sum_moments(
                f"if(distance <= {cutoff}D, {term}, 0)" for term in self._terms
            )
            moments_df = (
                self.distances(df, best_estimates, n_searches)
                .groupBy("cohort")
                .agg(inlier_moments)
            )
            final_estimates = self._estimate(moments_df, _REWEIGHTING_QUANTILE)
            return materialize(
                final_estimates.select("cohort", "mean", "factor"),
                "estimates",
                keep=True,
            )

    def distances(
        self, df: DataFrame, estimates: DataFrame, n_estimates: int
    ) -> DataFrame:
        """Join rows with their cohort's estimates, and add the squared Mahalanobis `distance`."""

        def build_whitening_sql(axis: int) -> str:
            row_offset = _triangular_row_offset(axis)
            prior_terms = "".join(
                f" - factor[{row_offset + j}] * z{j}" for j in range(axis)
            )
            return f"(x{axis} - mean[{axis}]{prior_terms}) / factor[{row_offset + axis}] AS z{axis}"

        can_broadcast = n_estimates * len(self._terms) <= _MAX_BROADCAST_VALUES
        joined_df = skew_join(
            df, F.broadcast(estimates) if can_broadcast else estimates, ["cohort"]
        )
        distance_sql = " + ".join(f"z{axis} * z{axis}" for axis in self._axes)
        return joined_df.selectExpr(
            "*", *map(build_whitening_sql, self._axes), f"{distance_sql} AS distance"
        )

    def _starts(self, df: DataFrame) -> DataFrame:
        """Return the classical and median-based initial estimates for each cohort.

        Medians are exact over quantised values, which have low cardinality at any cohort size.
        """
        medians_sql = _array_sql(
            f"median(rint(x{axis} * 256)) / 256" for axis in self._axes
        )
        moments_df = df.groupBy("cohort").agg(
            _sum_moments(self._terms), F.expr(medians_sql).alias("medians")
        )
        diagonal_factor = _array_sql(
            f"{self._floors[row] * (row == column)}D" for row, column in self._pairs
        )
        classical_sql = "struct('classical' search, mean, factor)"
        starts_sql = _array_sql(
            [
                classical_sql,
                f"struct('medians' search, medians mean, {diagonal_factor} factor)",
            ]
        )
        return self._estimate(moments_df, 1).selectExpr(
            "cohort", f"inline({starts_sql})", "double('inf') log_det", "true open"
        )

    def _concentrate(
        self, df: DataFrame, searches: DataFrame, n_searches: int
    ) -> DataFrame:
        """Run one C-step. The boundary bin gets a fractional weight, which also handles ties."""
        search_keys = ["cohort", "search", F.col("log_det").alias("log_det_before")]
        distance_bin = F.floor(F.log1p("distance") * _N_DISTANCE_BINS).alias("ring")
        distances_df = self.distances(df, searches, n_searches)
        bins_df = distances_df.groupBy(*search_keys, distance_bin).agg(
            _sum_moments(self._terms)
        )

        search_window = Window.partitionBy("cohort", "search")
        bin_count = F.col("moments")[0]
        support_size = F.floor(
            (F.sum(bin_count).over(search_window) + len(self._floors) + 1) / 2
        )
        preceding_count = (
            F.sum(bin_count).over(search_window.orderBy("ring")) - bin_count
        )
        moments_df = (
            bins_df.withColumn(
                "part",
                F.least((support_size - preceding_count) / bin_count, F.lit(1.0)),
            )
            .filter("part > 0")
            .groupBy("cohort", "search", "log_det_before")
            .agg(_sum_moments(f"part * moments[{i}]" for i in range(len(self._terms))))
        )
        is_active = (F.col("log_det") < F.col("log_det_before") - TOLERANCE).alias(
            "open"
        )
        estimates = self._estimate(moments_df, 0.5)
        return estimates.select(
            "cohort", "search", "mean", "factor", "log_det", is_active
        )

    def _estimate(self, moments_df: DataFrame, support_fraction: float) -> DataFrame:
        """Compute `mean`, `factor` and `log_det` from the `moments` of the closest rows.

        The moments cover `support_fraction` of the rows, so the covariance is scaled by a
        consistency correction that compensates for trimming normal data. Each Cholesky entry
        (i, j) is computed from the covariance and the preceding entries.
        """
        n_features, correction = len(self._floors), 1.0
        if support_fraction < 1:
            correction = support_fraction / _chi_square_cdf(
                chi_square_quantile(support_fraction, n_features), n_features + 2
            )
        entries_sql = _array_sql(
            f"struct({i} i, {j} j, {_triangular_row_offset(i)} row_i, {_triangular_row_offset(j)} row_j, "
            f"{self._floors[i] ** 2}D least)"
            for i, j in self._pairs
        )
        residual_sql = f"""
            {correction}D * (moments[{1 + n_features} + size(done)] / moments[0] - mean[e.i] * mean[e.j])
            - aggregate(
                zip_with(slice(done, e.row_i + 1, e.j), slice(done, e.row_j + 1, e.j),
                    (one, other) -> one * other),
                0D, (total, product) -> total + product)"""
        diagonal_sql = f"sqrt(greatest({residual_sql}, 0) + e.least)"
        entry_sql = (
            f"if(e.i = e.j, {diagonal_sql}, ({residual_sql}) / done[e.row_j + e.j])"
        )
        log_det_sql = " + ".join(
            f"2 * ln(factor[{_triangular_row_offset(axis) + axis}])"
            for axis in self._axes
        )
        return moments_df.selectExpr(
            "*",
            f"transform(slice(moments, 2, {n_features}), total -> total / moments[0]) AS mean",
            f"aggregate({entries_sql}, array()::array<double>, "
            f"(done, e) -> array_append(done, {entry_sql})) AS factor",
            f"{log_det_sql} AS log_det",
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for `dof` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _sum_moments(terms: Iterable[str]) -> Column:
    """Sum each term into a `moments` array: the count, then values, then pairwise products."""
    return F.expr(_array_sql(f"sum({term})" for term in terms)).alias("moments")


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _triangular_row_offset(row: int) -> int:
    """Return the start index of `row` in a lower triangular matrix packed in row-major order."""
    return row * (row + 1) // 2


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF via the regularised lower incomplete gamma function's series."""
    x = value / 2
    powers = (dof / 2 + k for k in range(500))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )
