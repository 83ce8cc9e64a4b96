"""Equal-width histograms of multiple columns, returned as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.reshape import melt_by_position, column_name_at
from riskloom.operators.sampling import MAX_CLASSES
from riskloom.sources.tables import collect_bounded, create_small_df


def histogram(
    df: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's non-null values in ``num_bins`` bins from its minimum to its maximum.

    The last bin includes the maximum, empty bins are included, and a constant column spans its
    value plus or minus 0.5. When grouped with ``by``, such as a label, each group has its own range.
    """
    keys = ["position", *by]
    values_df = melt_by_position(df, columns, by).dropna()
    min_max_df = values_df.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    padded_df = min_max_df.selectExpr(
        *keys,
        "if(low = high, low - 0.5, low) AS low",
        "if(low = high, high + 0.5, high) AS high",
    )
    range_rows = collect_bounded(padded_df, len(columns) * MAX_CLASSES, "histograms")
    ranges_df = create_small_df(df.sparkSession, range_rows, padded_df.schema.toDDL())

    bin_index = f"least(floor(try_divide((value - low) * {num_bins}, high - low)), {num_bins - 1})"
    bin_counts_df = (
        values_df.join(F.broadcast(ranges_df), keys)
        .groupBy(*keys, F.expr(f"int({bin_index})").alias("bin_index"))
        .count()
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(bin_index, count))) AS counts"
            ),
            F.expr("sum(count) AS total"),
        )
    )
    all_bins_df = bin_counts_df.join(F.broadcast(ranges_df), keys).withColumn(
        "bin_index", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    row_count = "coalesce(try_element_at(counts, bin_index), 0)"
    return all_bins_df.withColumn("column_name", column_name_at(columns)).selectExpr(
        "column_name",
        *by,
        "bin_index",
        f"low + bin_index * (high - low) / {num_bins} AS bin_lower",
        f"low + (bin_index + 1) * (high - low) / {num_bins} AS bin_upper",
        f"{row_count} AS row_count",
        f"try_divide({row_count}, total * (high - low) / {num_bins}) AS density",
    )
