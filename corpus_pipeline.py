"""Corpus preparation pipeline: quality filtering, near-duplicate and substring deduplication, mixing, tokenization.

The stages are defined in `headroom.llm.stages`. Each stage's output is materialized as Parquet on shared storage before
the next stage reads it, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.llm.queries import read_table
from headroom.llm.stages import (
    Stage,
    cut_repeated_passages,
    encode_documents,
    keep_good_documents,
    keep_one_of_each_group,
    sample_to_targets,
)
from headroom.sources.scratch import materialize

STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", sample_to_targets),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized sample."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
