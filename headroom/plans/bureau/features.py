"""Parsing of bureau feature records, which arrive as JSON strings that may be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headroom.functions.text import is_json_object, parse_json_fields

_FEATURE_SCHEMA = "reported_on string, claim struct<cents: bigint>, entries array<string>, nachmeldegrund variant"


def parse_feature_fields(bureau_log: DataFrame) -> DataFrame:
    """Parse each feature record into typed columns; fields with the wrong type or format become null.

    Records are parsed before deduplication, so the raw JSON is never shuffled.
    """
    return (
        bureau_log.filter("kind = 'feature'")
        .withColumn("readable", is_json_object("feature_json"))
        .withColumn(
            "fields",
            parse_json_fields("IF(readable, feature_json, NULL)", _FEATURE_SCHEMA),
        )
        .selectExpr(
            "log_id",
            "user_id",
            "feature_code",
            "readable",
            r"try_cast(regexp_extract(fields.reported_on, r'\A(?!0000)\d{4}-\d\d-\d\d\z', 0) AS DATE) AS reported_on",
            "fields.claim.cents AS claim_cents",
            "array_size(fields.entries) AS entry_count",
            """IF(schema_of_variant(fields.nachmeldegrund) = 'STRING', string(fields.nachmeldegrund), NULL)
               AS follow_up""",
        )
        .distinct()
    )
