"""Registry-framed Avro page views: header parsing, body decoding, encoding.

A framed message is a zero byte, a 4-byte big-endian schema id, then the
Avro binary body written with that id's schema. The header is split with
column expressions. Bodies are flat records (numbers, texts, booleans and
unions of those), decoded a field at a time over whole Arrow batches
(``avro_body``). Encoding is pure column arithmetic.

The schema registry is a small configuration table, one row per writer
schema. The schemas of one subject are read on the driver, and their field
lists travel with the decoding tasks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pageflow.sources.avro_body import decode, main_type

# Subject under which the page-view writer schemas are registered.
PAGEVIEW_SUBJECT = "app-pageviews-value"
HEADER_BYTES = 5

READER_COLUMNS = ("user_id", "postcode", "webpage", "timestamp")

_SPARK_TYPES = {"long": "bigint", "int": "int", "boolean": "boolean", "double": "double", "float": "float", "string": "string", "bytes": "binary"}


@dataclass(frozen=True)
class WriterSchema:
    schema_id: int
    subject: str
    version: int
    fields: tuple  # ((name, avro_type), ...) in writer order
    defaults: dict


def _parse_schema(text: str) -> tuple[tuple, dict]:
    doc = json.loads(text)
    fields = tuple((f["name"], f["type"]) for f in doc.get("fields", []))
    defaults = {f["name"]: f["default"] for f in doc.get("fields", []) if "default" in f}
    return fields, defaults


def load_registry(registry: DataFrame, subject: str = PAGEVIEW_SUBJECT) -> dict[int, WriterSchema]:
    """The writer schemas of one subject, keyed by schema id."""
    out = {}
    for row in registry.where(F.col("subject") == subject).select("schema_id", "subject", "version", "schema").collect():
        fields, defaults = _parse_schema(row["schema"])
        out[int(row["schema_id"])] = WriterSchema(int(row["schema_id"]), row["subject"], int(row["version"]), fields, defaults)
    return out


def latest_reader(registry: dict[int, WriterSchema], subject: str = PAGEVIEW_SUBJECT) -> WriterSchema:
    """The newest version registered under ``subject``; its fields form the reader schema."""
    versions = [s for s in registry.values() if s.subject == subject]
    if not versions:
        raise ValueError(f"no schema registered under {subject}")
    return max(versions, key=lambda s: s.version)


# --------------------------------------------------------------------------
# Header
# --------------------------------------------------------------------------


def framed_schema_id(value: Column) -> Column:
    """The schema id of a framed value (signed 32-bit), or null when the value
    is null, shorter than the header, or does not start with a zero byte."""
    framed = value.isNotNull() & (F.octet_length(value) >= F.lit(HEADER_BYTES)) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    raw = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(raw >= F.lit(2**31), raw - F.lit(2**32)).otherwise(raw).cast("int")
    return F.when(framed, signed)


def decoder(writers: dict[int, WriterSchema], reader: WriterSchema):
    """An Arrow function ``(value, schema_id) -> struct`` of an ``error``, null when
    decoded, and the fields of ``reader``, null where the writer has none."""
    writer_fields = {schema_id: schema.fields for schema_id, schema in writers.items()}
    reader_fields = reader.fields
    columns = ", ".join(f"`{name}` {_SPARK_TYPES[main_type(avro_type)]}" for name, avro_type in reader_fields)

    @arrow_udf(f"error string, {columns}")
    def decode_batch(values: pa.Array, ids: pa.Array) -> pa.Array:
        return decode(values, ids, HEADER_BYTES, writer_fields, reader_fields)

    return decode_batch


# --------------------------------------------------------------------------
# Encoding (pure column expressions)
# --------------------------------------------------------------------------


def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def _varint_hex(z: Column) -> Column:
    """Hex of the unsigned varint of ``z`` (a long read as 64 unsigned bits)."""
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * i)
        # Shift distances of 64 or more wrap on the JVM; nothing follows the tenth byte.
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != F.lit(0) if 7 * (i + 1) < 64 else F.lit(False)
        byte = F.when(more, (rest.bitwiseAND(F.lit(0x7F))).bitwiseOR(F.lit(0x80))).otherwise(rest.bitwiseAND(F.lit(0x7F)))
        present = F.lit(True) if i == 0 else rest != F.lit(0)
        parts.append(F.when(present, _byte_hex(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def avro_long_hex(n: Column) -> Column:
    """Hex of a long as an Avro zigzag varint."""
    zig = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    return _varint_hex(zig)


def avro_string_hex(s: Column) -> Column:
    """Hex of a string as an Avro length-prefixed UTF-8 byte run."""
    utf8 = F.encode(s, "UTF-8")
    return F.concat(avro_long_hex(F.octet_length(utf8).cast("long")), F.hex(utf8))


def framed_record(schema_id: int, fields: list[tuple[str, str]]) -> Column:
    """Framed Avro value of a flat record of ``long`` and ``string`` fields."""
    header = "00" + f"{schema_id & 0xFFFFFFFF:08X}"
    parts = [F.lit(header)]
    for name, avro_type in fields:
        col = F.col(name)
        parts.append(avro_long_hex(col.cast("long")) if avro_type == "long" else avro_string_hex(col))
    return F.unhex(F.concat(*parts))


def decode_records(messages: DataFrame, registry: DataFrame | dict, subject: str = PAGEVIEW_SUBJECT) -> DataFrame:
    """Adds ``schema_id``, ``error`` (null when decoded) and the reader fields
    of the newest schema of ``subject``, with reader defaults applied.

    The record's broker time is kept as ``broker_time``, since the event has
    its own ``timestamp`` field.
    """
    if "timestamp" in messages.columns:
        messages = messages.withColumnRenamed("timestamp", "broker_time")
    schemas = registry if isinstance(registry, dict) else load_registry(registry, subject)
    reader = latest_reader(schemas, subject)
    framed = messages.withColumn("schema_id", framed_schema_id(F.col("value")))
    decoded = framed.withColumn("_d", decoder(schemas, reader)(F.col("value"), F.col("schema_id")))
    fields = {}
    for name, avro_type in reader.fields:
        fields[name] = F.col(f"_d.{name}")
        if name in reader.defaults:
            written = [i for i, schema in schemas.items() if name in dict(schema.fields)]
            default = F.lit(reader.defaults[name]).cast(_SPARK_TYPES[main_type(avro_type)])
            fields[name] = F.when(F.col("schema_id").isin(written), fields[name]).otherwise(default)
    known = {name: F.when(F.col("_d.error").isNull(), value) for name, value in fields.items()}
    return decoded.withColumns({"error": F.col("_d.error"), **known}).drop("_d")
