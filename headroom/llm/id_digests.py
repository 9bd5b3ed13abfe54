"""SHA-256 digests of the IDs in each group, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array

from headroom.llm.tasks import map_partitions


def hash_ids_by_key(
    df: DataFrame, key: str, id_column: str, stretch_bits: int = 16
) -> DataFrame:
    """Return each ``key`` with ``sha256``, the hex digest of its integer IDs sorted ascending and joined by commas.

    IDs are sorted and serialized in parallel, in chunks that each span ``2 ** stretch_bits`` values. SHA-256 is
    sequential, so the chunks of a key are then streamed through a single task, which holds one in memory at a time.
    """
    serialized_ids = array_join(
        sort_array(collect_list(id_column)).cast("array<string>"), ","
    ).cast("binary")
    chunks = df.groupBy(key, shiftright(id_column, stretch_bits).alias("stretch")).agg(
        serialized_ids.alias("ids")
    )
    sorted_chunks = (
        chunks.repartition(key).sortWithinPartitions(key, "stretch").drop("stretch")
    )
    schema = f"{key} {df.schema[key].dataType.simpleString()}, sha256 string"
    return map_partitions(sorted_chunks, partial(_hash_groups, key), schema)


def _hash_groups(key: str, stretches: Iterable[dict]) -> Iterator[dict]:
    for key_value, chunks in groupby(stretches, itemgetter(key)):
        digest = hashlib.sha256(next(chunks)["ids"])
        for chunk in chunks:
            digest.update(b"," + chunk["ids"])
        yield {key: key_value, "sha256": digest.hexdigest()}
