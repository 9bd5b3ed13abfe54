"""Join and grouping helpers that avoid shuffling text twice and keep the group size per task bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, lit

from headroom.operators.joins import bloom_prefilter, union_all


def left_join_annotations(
    df: DataFrame, annotations_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join materialized annotations, at most one per key, to large rows. Most unmatched rows skip the shuffle."""
    joined = bloom_prefilter(df, annotations_df, on).join(
        annotations_df, list(on), "left"
    )
    return union_all([bloom_prefilter(df, annotations_df, on, "left_anti"), joined])


def left_join_by_group(
    df: DataFrame,
    annotations_df: DataFrame,
    group_column: str,
    on: Sequence[str],
    n_groups: int | None = None,
) -> DataFrame:
    """Left-join annotations, at most one per key, to large rows in the same shuffle that partitions them by group.

    A regular join would shuffle the rows twice: by join key, then by ``group_column``. Instead, the annotations are
    unioned with the rows and copied onto them with a window function. If ``n_groups`` is given, groups must be numbered
    from 0 and each gets its own partition.
    """
    key_window = Window.partitionBy(group_column, *on)
    value_columns = [
        name for name in annotations_df.columns if name not in (group_column, *on)
    ]
    unioned = df.withColumn("_is_row", lit(True)).unionByName(
        annotations_df, allowMissingColumns=True
    )
    unioned = (
        unioned.repartitionById(n_groups, group_column)
        if n_groups
        else unioned.repartition(group_column)
    )
    return (
        unioned.withColumns(
            {name: F.max(name).over(key_window) for name in value_columns}
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate bucket members into bounded-size tiles so that each pair is compared in exactly one tile.

    Each member has a ``node`` and its bucket's slice counts, ``open_slices`` and ``settled_slices``. Members marked
    ``settled`` do not need to be compared with each other. A tile is a pair of slices, ``low`` and ``high``: it
    compares the ``in_low`` members with the rest, or with each other if the two slices are the same.
    """
    slice_id = expr(
        "IF(settled, open_slices + pmod(xxhash64(node), settled_slices), pmod(xxhash64(node), open_slices))"
    )
    partner_slices = expr(
        "sequence(0L, open_slices + IF(settled, 0, settled_slices) - 1)"
    )
    return (
        members.withColumn("partner", explode(partner_slices))
        .withColumns(
            {"low": least(slice_id, "partner"), "high": greatest(slice_id, "partner")}
        )
        .withColumn("in_low", slice_id == col("low"))
        .drop("partner", "settled", "open_slices", "settled_slices")
    )
