"""Validation and projection of raw event rows, shared by the batch and streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import payload
from larder.functions.timecols import day_of

RAW_COLUMNS = ["event_id", "session_id", "event_timestamp", "event_details"]
CLEAN_COLUMNS = ["event_id", "session_id", "event_timestamp", "day", "event", "recipe_id", "search_query"]


def classify_events(raw: DataFrame) -> DataFrame:
    """Add the parsed clean columns and ``reason`` (NULL for a valid row).

    A row is valid when it has a timestamp and its payload is a JSON object
    whose ``event`` key holds a string. Reasons, in order of precedence:
    ``null_timestamp``, ``not_json_object``, ``event_not_string``.
    """
    v = payload.parse(F.col("event_details"))
    reason = (F.when(F.col("event_timestamp").isNull(), "null_timestamp")
              .when(~payload.is_object(v), "not_json_object")
              .when(~payload.field_is_string(v, "event"), "event_not_string"))
    return raw.select(
        *RAW_COLUMNS, day_of(F.col("event_timestamp")).alias("day"),
        payload.field_text(v, "event").alias("event"), payload.field_text(v, "recipe_id").alias("recipe_id"),
        payload.field_text(v, "query").alias("search_query"), reason.alias("reason"))


def clean_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
