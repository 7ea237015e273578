"""Raw reading submissions sent as JSON: one object per line with ``seq``,
``user_id``, ``received_at`` and ``body``, itself an object with ``company``,
``kwh``, ``date`` and ``notes``.

Every field is read as text, whatever its JSON type, so that validation (not
the reader) decides what is a number or a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspark.functions.parsing import JsonField, json_body


def read_usage_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """JSON-lines submissions under ``path`` as the text columns of
    ``usage_submissions``, and the lines (``value``) that are no JSON object.

    A JSON number keeps its text (``5`` reads as ``"5"``); an absent key or body
    counts as null."""
    lines = spark.read.text(path).withColumn("_line", json_body("value"))
    readable = F.coalesce(F.schema_of_variant("_line").startswith("OBJECT"), F.lit(False))
    v = F.col("_line")

    def text(key: str):
        f = JsonField.from_raw(F.try_variant_get(v, f"$.body.{key}", "variant"))
        return F.when(f.is_string, f.text).when(f.present & ~f.is_null, F.to_json(f.raw)).alias(key)

    submissions = lines.where(readable).select(
        F.try_variant_get(v, "$.seq", "bigint").alias("seq"),
        F.try_variant_get(v, "$.user_id", "bigint").alias("user_id"),
        *[text(key) for key in ("company", "kwh", "date", "notes")],
        F.try_variant_get(v, "$.received_at", "string").try_cast("timestamp_ntz").alias("received_at"),
    )
    return submissions, lines.where(~readable).select("value")
