"""The legacy JSON feed: parsing into typed rows and a field inventory.

Text is parsed once into Spark's VARIANT type, which keeps each value's
JSON type (string, integer, decimal, double, boolean, null, object, array).
Typed extraction is then a column expression: a field becomes a value only
when its JSON type is the one expected, so strings and fractions in numeric
fields give null instead of a silent conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.session import saved, scratch_path
from pageflow.sinks.files import write_lines
from pageflow.operators.dedup import distinct_messages
from pageflow.sources.tables import legacy_lines

KEY = ["topic", "partition", "offset"]
KNOWN_FIELDS = ("user_id", "postcode", "webpage", "timestamp")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_kind(v: Column) -> Column:
    """JSON type name of a VARIANT value."""
    t = F.schema_of_variant(v)
    return (
        # Whole numbers are decimals only beyond 64 bits; a short one was written as 5.0.
        F.when(t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _integer(v: Column, name: str) -> Column:
    f = _field(v, name)
    return F.when(F.schema_of_variant(f).isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def _string(v: Column, name: str) -> Column:
    f = _field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``parse_ok`` and the four typed event fields to raw JSON lines."""
    # The parser stops after the first value and takes a repeated key for an error
    # unless told otherwise. Text after the object breaks the array or the wrapper.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.trim(F.col("value"))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    v = F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))
    parsed = lines.withColumn("_v", v).withColumn("parse_ok", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    ok = F.col("parse_ok")
    return parsed.select(
        *[c for c in lines.columns],
        "parse_ok",
        F.when(ok, _integer(F.col("_v"), "user_id")).alias("user_id"),
        F.when(ok, _string(F.col("_v"), "postcode")).alias("postcode"),
        F.when(ok, _string(F.col("_v"), "webpage")).alias("webpage"),
        F.when(ok, _integer(F.col("_v"), "timestamp")).alias("timestamp"),
        "_v",
    )


def parse_json_messages(spark: SparkSession, base: str, dead_letter: str | None = None) -> DataFrame:
    """One typed row per distinct legacy message, flagged when not a JSON
    object; the unparseable lines are written to a dead-letter folder."""
    parsed = saved(parse_lines(distinct_messages(legacy_lines(spark, base))).drop("_v"))
    write_lines(legacy_dead_letters(parsed), dead_letter or scratch_path(spark, "legacy-dead-letters"))
    return parsed.select(*KEY, "parse_ok", "user_id", "postcode", "webpage", "timestamp")


def legacy_dead_letters(parsed: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, kept as received for the dead-letter output."""
    return parsed.where(~F.col("parse_ok")).select(*KEY, F.lit("unparseable").alias("reason"), F.coalesce(F.col("value"), F.lit("")).alias("line"))


def json_field_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Top-level field names and JSON types seen in the legacy feed."""
    parsed = parse_lines(distinct_messages(legacy_lines(spark, base))).where("parse_ok")
    fields = parsed.select(F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "fv"))
    typed = fields.select("field", json_kind(F.col("fv")).alias("json_type"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "known", F.col("field").isin(*KNOWN_FIELDS)
    )


