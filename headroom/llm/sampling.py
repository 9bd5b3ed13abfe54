"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    row_number,
)

from headroom.errors import InputError
from headroom.llm.expressions import deterministic_uniform

MAX_CLASSES = 1000


def sample_per_class(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Deterministically sample distinct, non-empty, untruncated texts from each class in ``labels(doc_id, label)``.

    Each class is limited to ``max_documents`` texts and ``max_bytes`` bytes in total. Returns ``label``, ``text`` and
    ``class_size``, the number of label rows in the class. Null ids and labels are ignored.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(max_classes + 1).collect()
    if len(class_counts) > max_classes:
        raise InputError(f"the labels name more than {max_classes} classes")
    class_size = (
        create_map(*(lit(value) for row in class_counts for value in row))[col("label")]
        if class_counts
        else lit(0)
    )

    # Downsample first so that even the largest class's window partition holds only about 2 * max_documents rows.
    random_value = deterministic_uniform("training sample", "doc_id")
    downsampled = labels.withColumn("class_size", class_size).filter(
        random_value * col("class_size") < 2 * max_documents
    )
    sample_rank = row_number().over(
        Window.partitionBy("label").orderBy(random_value, "doc_id")
    )
    sampled_labels = (
        downsampled.distinct()
        .withColumn("place", sample_rank)
        .filter(col("place") <= max_documents)
    )

    n_bytes = octet_length("text")
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(n_bytes.between(1, max_bytes))
    )
    distinct_texts = texts.groupBy("label", "class_size", "text").agg(
        F.min("place").alias("place")
    )
    # Sort very large texts last so that a single one cannot exhaust its class's byte budget.
    budget_window = Window.partitionBy("label").orderBy(
        n_bytes > max_bytes // 16, "place", "text"
    )
    within_budget = distinct_texts.withColumn(
        "used", F.sum(n_bytes).over(budget_window)
    ).filter(col("used") <= max_bytes)
    return within_budget.select("label", "text", "class_size")
