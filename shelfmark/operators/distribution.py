"""Histograms and density curves of ratings.

Both use pre-aggregated counts, rows of a ``rating`` and its count ``n``, so the catalog is read once. Any other
columns are treated as grouping keys, and each group gets its own result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import running_total
from shelfmark.sources.staging import Staged, stage

# Densities below this are rounding noise and are reported as 0.
_NEGLIGIBLE_DENSITY = 1e-12

# The smaller of the Freedman-Diaconis and Sturges widths, with the former capped at 2 * sqrt(n) bins.
_AUTO_BIN_WIDTH_SQL = "least(greatest(2 * iqr / cbrt(total), span / (2 * sqrt(total))), span / (log2(total) + 1))"


def count_ratings(catalog: DataFrame, *group_cols: str) -> DataFrame:
    return (
        catalog.filter("rating IS NOT NULL")
        .groupBy(*group_cols, "rating")
        .agg(F.count("*").alias("n"))
    )


class RatingDistribution:
    """Histogram and density estimate from rating counts. The bin count is chosen automatically unless ``bins`` is set."""

    def __init__(self, rating_counts: DataFrame, bins: int | None = None):
        self._group = [
            name for name in rating_counts.columns if name not in ("rating", "n")
        ]
        # A constant key lets ungrouped data use the same joins and aggregations as grouped data.
        self._keys = self._group or ["_all"]
        self._tallies = stage(
            rating_counts if self._group else rating_counts.withColumn("_all", F.lit(0))
        )
        bin_count = bins or f"ceil(round(span / {_AUTO_BIN_WIDTH_SQL}, 9))"
        self._layout = stage(
            self._summary().selectExpr(
                "*", f"CAST(IF(span = 0, 1, {bin_count}) AS int) AS bins"
            )
        )

    def histogram(self) -> DataFrame:
        """Return all equal-width bins, even empty ones. Each includes its lower edge; the last includes both edges."""
        bin_sql = "IF(span = 0, 0, least(floor(round(bins * (rating - low) / span, 9)), bins - 1))"
        layout_cols = [*self._keys, "low", "span", "bins"]
        binned_counts = self._with(self._layout).selectExpr(
            *layout_cols, f"CAST({bin_sql} AS int) AS bin", "n"
        )
        empty_bins = self._layout.frame.selectExpr(
            *layout_cols, "explode(sequence(0, bins - 1)) AS bin", "0L AS n"
        )
        return (
            binned_counts.unionByName(empty_bins)
            .groupBy(*layout_cols, "bin")
            .agg(F.sum("n").alias("n_books"))
            .selectExpr(
                *self._group,
                "bin",
                "round(low + bin * span / bins, 9) AS lower_edge",
                "round(low + (bin + 1) * span / bins, 9) AS upper_edge",
                "n_books",
            )
        )

    def density(self, n_points: int = 200) -> DataFrame:
        """Compute a Gaussian kernel density estimate with Scott's bandwidth; ``height`` is scaled to the histogram."""
        kernel_sql = "exp(-0.5 * pow((x - rating) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
        return (
            self._with(self._bandwidths())
            .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point")
            .selectExpr("*", f"low + point * span / {n_points - 1} AS x")
            .groupBy(*self._keys, "point", "x", "area")
            .agg(F.expr(f"sum(n * {kernel_sql}) / sum(n) AS density"))
            .withColumn(
                "density", F.expr(f"IF(density < {_NEGLIGIBLE_DENSITY}, 0D, density)")
            )
            .selectExpr(
                *self._group,
                "point",
                "round(x, 9) AS x",
                "density",
                "density * area AS height",
            )
        )

    def _with(
        self, group_stats: DataFrame | Staged, rating_counts: DataFrame | None = None
    ) -> DataFrame:
        df = self._tallies.frame if rating_counts is None else rating_counts
        return lookup_join(df, group_stats, self._keys, spread_by=["rating"])

    def _bandwidths(self) -> DataFrame:
        stddev_sql = "sqrt(sum(n * pow(rating - mean, 2)) / (sum(n) - 1))"
        return (
            self._with(self._layout)
            .filter("span > 0")
            .groupBy(*self._keys, "low", "span", F.expr("total * span / bins AS area"))
            .agg(F.expr(f"{stddev_sql} * pow(sum(n), -0.2) AS bandwidth"))
        )

    def _summary(self) -> DataFrame:
        """Compute the count, minimum, range, mean and exact interquartile range of each group."""
        grouped = self._tallies.frame.groupBy(*self._keys)
        aggregations = [
            F.expr("sum(n) AS total"),
            F.expr("min(rating) AS low"),
            F.expr("max(rating) - min(rating) AS span"),
            F.expr("sum(n * rating) / sum(n) AS mean"),
        ]
        if self._tallies.fits_broadcast:
            return grouped.agg(
                *aggregations,
                F.expr(
                    "percentile(rating, 0.75, n) - percentile(rating, 0.25, n) AS iqr"
                ),
            )

        # Spark's percentile holds all distinct values in one task, so use cumulative counts at high cardinality.
        summary = stage(grouped.agg(*aggregations))
        cumulative_counts = running_total(
            self._tallies.frame, self._keys, "rating", "n", "passed"
        )
        iqr = F.expr(f"{_quantile_sql(0.75)} - {_quantile_sql(0.25)} AS iqr")
        return summary.frame.join(
            self._with(summary, cumulative_counts).groupBy(*self._keys).agg(iqr),
            self._keys,
        )


def _quantile_sql(quantile: float) -> str:
    """Build the SQL aggregate for a linearly interpolated quantile over cumulative rating counts."""
    position = f"({quantile}D * (total - 1))"
    lower, upper = (
        f"min(IF(passed > {round_fn}{position}, rating, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * max({position} - floor{position}))"
