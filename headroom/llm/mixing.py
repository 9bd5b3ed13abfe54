"""Sample a corpus so that its tokens match target shares along several dimensions at once.

Documents with the same value in every dimension form a cell. Iterative proportional fitting (IPF, or raking; Deming
and Stephan, 1940) scales the cells' sampling rates to each dimension's targets in turn until all are met. Rates are
probabilities, so they are effectively capped at 1. Scaling up a capped cell has no effect, so each scaling factor is
chosen to close the gap using only the uncapped cells.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    when,
)
from pyspark.sql.types import NumericType, StringType

from headroom.errors import InputError
from headroom.llm.expressions import deterministic_uniform, text_or_empty
from headroom.llm.topics import ClusteringConfig, fit_topics, with_topic
from headroom.operators.frames import unique_column_name
from headroom.operators.joins import lookup_join
from headroom.sources.scratch import materialize

# Either relative weights by value, or an exponent that weights each value by its token count raised to that power.
Target = Mapping[str | None, float] | float

# Keeps rates finite when the targets conflict.
MAX_RATE = 1e9

# Limits how much the correction for capped cells can change a step, since the step may bring them back under the cap.
MAX_STEP_MULTIPLIER = 2


@dataclass(frozen=True)
class RakingConfig:
    """Convergence criteria and execution strategy for raking.

    Fitting stops once every value is within ``tolerance`` of its target, as a fraction of the sampled tokens, or with
    a warning after ``max_sweeps``. Up to ``max_local_cells`` cells are fitted on the driver and broadcast. Larger
    inputs use Spark aggregations and a shuffle join, with the same result.
    """

    tolerance: float = 1e-5
    max_sweeps: int = 300
    max_local_cells: int = 200_000


def existing_metadata_columns(documents: DataFrame) -> set[str]:
    """Return which of ``topic`` (string) and ``n_tokens`` (numeric) already exist with the expected type."""
    expected_types = {"topic": StringType, "n_tokens": NumericType}
    return {
        column.name
        for column in documents.schema
        if isinstance(column.dataType, expected_types.get(column.name, ()))
    }


def with_tokens_and_topic(
    documents: DataFrame, clustering: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Add any missing columns needed by `mix`: ``n_tokens`` (the word count) and a ``topic`` fitted on the corpus.

    Columns reported by `existing_metadata_columns` are preserved; those with the wrong type are replaced. Long texts
    are never truncated, and a text without words has no topic.
    """
    existing_columns = existing_metadata_columns(documents)
    if "topic" not in existing_columns:
        documents = with_topic(documents, fit_topics(documents, clustering))
    if "n_tokens" not in existing_columns:
        documents = documents.withColumn(
            "n_tokens", regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
        )
    return documents


def mix(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Add ``probability`` and ``selected``, so that the selected documents meet the ``targets`` in expectation.

    The token budget is ``token_share`` of the total ``n_tokens``. Each target names a column and specifies how the
    budget is split among its values. A value with too few tokens is sampled in full, and the shortfall is
    redistributed proportionally among the others. Values missing from a weight mapping get zero weight. The documents
    are scanned twice and are not shuffled.

    Null is treated as an ordinary value, and null or negative token counts are treated as 0. The random draw depends
    only on ``doc_id`` and ``seed``, so retries are deterministic, and rows with the same id (or a null id) share one
    draw. Existing output columns are replaced, and all others pass through. Empty input gives empty output.
    """
    if not targets or not 0 < token_share <= 1:
        raise InputError(
            "mixing needs at least one target and a token share above 0 and at most 1"
        )
    cell_key = array(*(col(name).cast("string") for name in targets))
    token_sum = F.sum(greatest(col("n_tokens").cast("double"), lit(0.0)))
    cells = materialize(
        documents.groupBy(cell_key.alias("cell")).agg(token_sum.alias("tokens")),
        "cells",
    )
    n_cells, total_tokens = cells.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()

    budget = token_share * total_tokens
    initial_cells = _with_target_tokens(
        cells, list(targets.values()), budget
    ).withColumn("rate", lit(float(token_share)))
    rake = _rake_in_memory if n_cells <= raking.max_local_cells else _rake_distributed
    rates, max_error = rake(
        initial_cells, len(targets), raking.tolerance * budget, raking.max_sweeps
    )
    if max_error > raking.tolerance * budget:
        warnings.warn(
            f"the targets conflict: one is missed by {max_error / budget:.3%} of the sample",
            stacklevel=2,
        )

    key_col, rate_col = (unique_column_name(name, documents) for name in rates.columns)
    with_rates = lookup_join(
        documents.withColumn(key_col, cell_key),
        rates.toDF(key_col, rate_col),
        [key_col],
    )
    probability = least(rate_col, lit(1.0))
    output_columns = {
        "probability": probability,
        "selected": deterministic_uniform(f"mix {seed}", "doc_id") < probability,
    }
    return with_rates.withColumns(output_columns).drop(key_col, rate_col)


def _with_target_tokens(
    cells: DataFrame, targets: Sequence[Target], budget: float
) -> DataFrame:
    """Add one ``goal_<axis>`` column per axis, holding the target token count for the cell's value on that axis."""
    axis_values = cells.select(posexplode("cell").alias("axis", "value"), "tokens")
    marginals = axis_values.groupBy("axis", "value").agg(
        F.sum("tokens").alias("tokens")
    )
    marginals = materialize(
        marginals.withColumn(
            "weight", array(*map(_target_weight, targets))[col("axis")]
        ),
        "margins",
    )
    target_tokens = least(
        "tokens",
        _requested_tokens(_solve_water_filling(marginals, len(targets), budget)),
    )
    for axis in range(len(targets)):
        axis_targets = marginals.filter(col("axis") == axis).select(
            array("value").alias("at"), target_tokens.alias(f"goal_{axis}")
        )
        cells = lookup_join(_with_axis_value(cells, axis), axis_targets, ["at"]).drop(
            "at"
        )
    return cells


def _target_weight(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return when(col("tokens") > 0, F.pow("tokens", float(target))).otherwise(0.0)
    if not all(weight >= 0 for weight in target.values()):
        raise InputError("target weights must not be negative")
    weight_cases = (
        when(col("value").eqNullSafe(value), float(weight))
        for value, weight in target.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def _requested_tokens(levels: list[float]) -> Column:
    return lit(levels)[col("axis")] * col("weight")


def _solve_water_filling(
    marginals: DataFrame, n_axes: int, budget: float
) -> list[float]:
    """Return each axis's tokens per unit weight. Terminates because levels only rise when more values are exhausted."""
    levels, n_exhausted = [0.0] * n_axes, None
    while True:
        is_exhausted = _requested_tokens(levels) >= col("tokens")
        axis_stats = (
            marginals.groupBy("axis")
            .agg(
                count_if(is_exhausted),
                F.sum(when(is_exhausted, col("tokens"))),
                F.sum(when(~is_exhausted, col("weight"))),
            )
            .collect()
        )
        for axis, _, exhausted_tokens, remaining_weight in axis_stats:
            if remaining_weight:
                levels[axis] = max(
                    levels[axis], (budget - (exhausted_tokens or 0)) / remaining_weight
                )
        prev_n_exhausted = n_exhausted
        n_exhausted = sum(row[1] for row in axis_stats)
        if n_exhausted == prev_n_exhausted:
            return levels


def _with_axis_value(cells: DataFrame, axis: int) -> DataFrame:
    """Add the cell's value on ``axis`` as the join key ``at``, wrapped in an array to make the join null-safe."""
    return cells.withColumn("at", F.slice("cell", axis + 1, 1))


def _rake_in_memory(
    cells: DataFrame, n_axes: int, tolerance: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Run raking on the driver. Return ``(cell, rate)`` and the maximum absolute error of the last sweep, in tokens."""
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    rate = table["rate"].to_numpy()
    axis_values = [
        pc.list_element(table["cell"], axis).combine_chunks() for axis in range(n_axes)
    ]
    axis_group_ids = [
        values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for values in axis_values
    ]
    for _ in range(max_sweeps):
        max_error = 0.0
        for axis, group_ids in enumerate(axis_group_ids):
            target = table[f"goal_{axis}"].to_numpy()
            sampled = np.bincount(group_ids, tokens * np.minimum(rate, 1))[group_ids]
            uncapped = np.bincount(group_ids, tokens * rate * (rate < 1))[group_ids]
            ipf_factor = np.divide(
                target, sampled, out=np.ones_like(target), where=sampled > 0
            )
            adjusted_factor = np.divide(
                uncapped + target - sampled,
                uncapped,
                out=ipf_factor.copy(),
                where=uncapped > 0,
            )
            rate = np.minimum(
                rate
                * np.clip(
                    adjusted_factor,
                    ipf_factor / MAX_STEP_MULTIPLIER,
                    ipf_factor * MAX_STEP_MULTIPLIER,
                ),
                MAX_RATE,
            )
            max_error = np.abs(target - sampled).max(initial=max_error)
        if max_error <= tolerance:
            break
    return (
        broadcast(
            cells.sparkSession.createDataFrame(
                pa.table({"cell": table["cell"], "rate": rate})
            )
        ),
        max_error,
    )


def _rake_distributed(
    cells: DataFrame, n_axes: int, tolerance: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Run the same algorithm as `_rake_in_memory` with Spark aggregations, scaling to any number of cells."""
    for _ in range(max_sweeps):
        cells = cells.withColumn("miss", lit(0.0))
        for axis in range(n_axes):
            keyed_cells = _with_axis_value(cells, axis)
            marginals = keyed_cells.groupBy("at").agg(
                expr("sum(tokens * least(rate, 1)) AS reached"),
                expr("sum(IF(rate < 1, tokens * rate, 0)) AS free"),
            )
            ipf_factor = f"IF(reached > 0, goal_{axis} / reached, 1)"
            adjusted_factor = (
                f"IF(free > 0, (free + goal_{axis} - reached) / free, {ipf_factor})"
            )
            clipped_factor = f"least(greatest({adjusted_factor}, {ipf_factor} / {MAX_STEP_MULTIPLIER}), {ipf_factor} * {MAX_STEP_MULTIPLIER})"
            updates = {
                "rate": expr(f"least(rate * {clipped_factor}, {MAX_RATE})"),
                "miss": expr(f"greatest(miss, abs(goal_{axis} - reached))"),
            }
            cells = materialize(
                lookup_join(keyed_cells, marginals, ["at"])
                .withColumns(updates)
                .drop(*marginals.columns),
                "rates",
            )
        max_error = cells.selectExpr("coalesce(max(miss), 0)").first()[0]
        if max_error <= tolerance:
            break
    return cells.select("cell", "rate"), max_error
