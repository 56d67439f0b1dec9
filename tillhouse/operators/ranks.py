"""Global ranks and rank correlation without a single-partition sort."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import shuffle_partition_count
from tillhouse.scratch import materialise


def compute_mean_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return the ``rank`` of each distinct value in a finite numeric column, averaging ties.

    Values are split into buckets by approximate quantile. Each bucket is ranked independently and
    offset by the number of rows in the lower buckets.
    """
    counts = df.groupBy(column).count()
    num_buckets = shuffle_partition_count(df.sparkSession)
    quantiles = counts.approxQuantile(
        column, [i / num_buckets for i in range(num_buckets)], 0.1 / num_buckets
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    counts = Bucketizer(splits=splits, inputCol=column, outputCol="range").transform(
        counts
    )

    offsets, cumulative_rows = [], 0
    bucket_sizes = dict(counts.groupBy("range").sum("count").collect())
    for bucket in range(len(splits)):
        offsets.append(cumulative_rows)
        cumulative_rows += bucket_sizes.get(bucket, 0)

    running_count = F.sum("count").over(Window.partitionBy("range").orderBy(column))
    max_rank = F.lit(offsets)[F.col("range").cast("int")] + running_count
    return counts.select(column, (max_rank - (F.col("count") - 1) / 2).alias("rank"))


def compute_correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the count of non-null ``points`` and their ``pearson`` and ``spearman``.

    Both coefficients are null unless each column has at least two distinct values.
    """
    points = materialise(df.select(x, y).dropna())
    ranked = points
    for column, rank_col in ((x, "x_rank"), (y, "y_rank")):
        ranks = compute_mean_ranks(points, column).withColumnRenamed("rank", rank_col)
        ranked = skew_join(ranked, ranks, [column], traffic=points)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return ranked.agg(
        F.count("*").alias("points"),
        F.when(both_vary, _pearson(x, y)).alias("pearson"),
        F.when(both_vary, _pearson("x_rank", "y_rank")).alias("spearman"),
    )


def _pearson(x: str, y: str) -> Column:
    """Compute Pearson correlation without ``corr``, which fails on constant input in ANSI mode."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
