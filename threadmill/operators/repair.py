"""Recover raw dead letters that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.json_values import is_json, string_field
from threadmill.operators.decoding import (
    CURRENT_SCHEMA_VERSION,
    decode_any_version,
    decode_events,
)
from threadmill.schemas import MESSAGE_COLUMNS


def _unwrap(dead_letters: DataFrame) -> DataFrame:
    """Unwrap double-encoded JSON and single-element arrays, recording which case applied in `wrapping`."""
    value = F.col("msg_value")
    is_json_string = value.rlike(r'\A\s*"') & is_json(value)
    is_singleton_array = (
        value.rlike(r"\A\s*\[\s*\{")
        & is_json(value)
        & (F.json_array_length(value) == 1)
    )
    json_array = F.when(is_json_string, F.concat(F.lit("["), value, F.lit("]"))).when(
        is_singleton_array, value
    )
    return dead_letters.withColumns(
        {
            "wrapping": F.when(is_json_string, "encoded_twice").when(
                is_singleton_array, "in_a_list"
            ),
            "msg_value": F.coalesce(
                F.get(F.from_json(json_array, "array<string>"), 0), value
            ),
        }
    )


def _quoted_integer(field_name: str) -> Column:
    return F.regexp_substr(
        string_field(F.col("msg_value"), field_name), F.lit(r"\A-?\d+\z")
    ).try_cast("bigint")


def repair(dead_letters: DataFrame) -> DataFrame:
    """Decode recoverable dead letters into comments, recording the repair type in `repair`.

    The types are `encoded_twice`, `in_a_list`, `old_schema` and `quoted_id`. Messages that still lack
    a `comment_id` or have an unparseable `user_id` are excluded and remain dead letters.
    """
    with_metadata = decode_events(_unwrap(dead_letters)).select(
        *MESSAGE_COLUMNS, "wrapping", "metadata"
    )
    candidates = decode_any_version(with_metadata).filter(
        F.col("reason").isNull() | (F.col("reason") == "bad_comment_id")
    )
    is_old_schema = F.col("schema_version") != CURRENT_SCHEMA_VERSION
    repair_type = F.coalesce(
        "wrapping", F.when(is_old_schema, "old_schema").otherwise("quoted_id")
    )
    id_columns = {
        "comment_id": F.coalesce(
            "comment_id", F.when(~is_old_schema, _quoted_integer("comment_id"))
        ),
        "user_id": F.coalesce("user_id", _quoted_integer("user_id")),
    }
    has_raw_user_id = F.from_json("msg_value", "user_id string")["user_id"].isNotNull()
    has_valid_ids = F.col("comment_id").isNotNull() & (
        F.col("user_id").isNotNull() | ~has_raw_user_id
    )
    repaired = candidates.withColumns({**id_columns, "repair": repair_type}).filter(
        has_valid_ids
    )
    return repaired.drop("wrapping", "schema_version", "reason")
