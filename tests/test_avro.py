"""Framed Avro decoding and encoding."""


import json

from pyspark.sql import functions as F

from pageflow.plans import messages
from pageflow.sources.avro import decode_records, framed_record
from pageflow.sources.tables import app_messages, writer_schemas

V1 = '{"type":"record","name":"PageView","fields":[{"name":"user_id","type":"long"},{"name":"postcode","type":"string"},{"name":"webpage","type":"string"},{"name":"timestamp","type":"long"}]}'
V3 = (
    '{"type":"record","name":"PageView","fields":[{"name":"user_id","type":"long"},{"name":"postcode","type":"string"},'
    '{"name":"webpage","type":"string"},{"name":"timestamp","type":"long"},'
    '{"name":"referrer","type":["null","string"],"default":null},{"name":"device","type":"string","default":"web"}]}'
)
V2 = V3.replace(',{"name":"device","type":"string","default":"web"}', "")
OTHER = '{"type":"record","name":"Checkout","fields":[{"name":"order_ref","type":"string"}]}'
# A made-up record body: (1, SW19, /home, 1700000000) under schema version 1.
BODY = "0208535731390a2f686f6d6580c49fd50c"


def _registry(spark):
    rows = [(1, "app-pageviews-value", 1, V1), (2, "app-pageviews-value", 2, V2), (3, "app-pageviews-value", 3, V3), (4, "app-checkouts-value", 1, OTHER)]
    return spark.createDataFrame(rows, "schema_id int, subject string, version int, schema string")


def _messages(spark, values):
    rows = [(None, v, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def test_decodes_the_documented_record(spark):
    out = decode_records(_messages(spark, [bytes.fromhex("0000000001" + BODY)]), _registry(spark)).first()
    assert (out["error"], out["schema_id"], out["user_id"], out["postcode"], out["webpage"], out["timestamp"]) == (None, 1, 1, "SW19", "/home", 1700000000)
    assert (out["referrer"], out["device"]) == (None, "web")


def test_undecodable_values_are_flagged_not_fatal(spark):
    good = bytes.fromhex("0000000001" + BODY)
    # Deliberately broken values, made up for the test.
    bad = [
        None,
        b"",
        b"\x00\x01",
        good[:-1],
        b"\x01" + good[1:],
        bytes.fromhex("000000004d" + BODY),
        bytes.fromhex("0000000004" + BODY),
        good + b"\x00",
    ]
    out = decode_records(_messages(spark, bad + [good]), _registry(spark)).orderBy("offset").collect()
    assert [r["error"] is None for r in out] == [False] * len(bad) + [True]


def test_newer_writer_fields_and_reader_defaults(spark):
    ref = b"https://a.example/"
    v2 = bytes.fromhex("0000000002" + BODY) + b"\x02" + bytes([len(ref) * 2]) + ref
    v3 = bytes.fromhex("0000000003" + BODY) + b"\x00" + b"\x06app"
    rows = decode_records(_messages(spark, [v2, v3]), _registry(spark)).orderBy("offset").collect()
    assert (rows[0]["referrer"], rows[0]["device"]) == (ref.decode(), "web")
    assert (rows[1]["referrer"], rows[1]["device"], rows[1]["postcode"]) == (None, "app", "SW19")


def test_encoding_round_trips(spark):
    rows = [(0, "", "", 0), (-1, "ü€𝄞", "/x", 1), (9223372036854775807, "N1", "w" * 300, -9223372036854775808), (1, "SW19", "/home", 1700000000)]
    df = spark.createDataFrame(rows, "user_id long, postcode string, webpage string, timestamp long")
    fields = [("user_id", "long"), ("postcode", "string"), ("webpage", "string"), ("timestamp", "long")]
    enc = df.select(framed_record(1, fields).alias("value")).collect()
    assert enc[3]["value"].hex() == "0000000001" + BODY
    msgs = _messages(spark, [r["value"] for r in enc])
    back = decode_records(msgs, _registry(spark)).orderBy("offset").collect()
    assert [(r["user_id"], r["postcode"], r["webpage"], r["timestamp"]) for r in back] == rows


def test_decoded_and_quarantined_partition_the_topic(spark, sf001):
    total = app_messages(spark, sf001).count()
    good = messages.decode_avro_messages(spark, sf001)
    bad = messages.skip_corrupt_messages(spark, sf001)
    assert good.count() + bad.count() == total
    assert good.join(bad, ["topic", "partition", "offset"]).count() == 0


def test_published_records_decode_to_their_events(spark, sf001):
    records = messages.publish_keyed_messages(spark, sf001, target=None)
    decoded = decode_records(
        records.select("key", "value", F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")),
        writer_schemas(spark, sf001),
    )
    assert decoded.where("error IS NOT NULL").count() == 0
    assert decoded.where(F.col("key") != F.encode("postcode", "UTF-8")).count() == 0


def test_number_beyond_64_bits_is_an_error_not_a_crash(spark, sf001):
    # A message made up for the test: its first number is a ten-byte varint above 64 bits.
    value = b"\x00\x00\x00\x00\x01" + b"\xff" * 9 + b"\x7f" + b"\x04N1\x02a\x02"
    message = spark.createDataFrame([(bytearray(value),)], "value binary").selectExpr(
        "cast(null as binary) as key", "value", "'t' as topic", "0 as partition", "0L as offset", "timestamp'2024-05-06' as timestamp", "1 as timestampType"
    )
    assert decode_records(message, writer_schemas(spark, sf001)).first()["error"] == "varint out of range"


def _written_by_avro(spark, schema: dict, record: dict) -> bytes:
    """The body that the Avro library in Spark writes for a record."""
    avro = spark._jvm.org.apache.avro
    parsed = avro.Schema.Parser().parse(json.dumps(schema))
    filled = spark._jvm.org.apache.avro.generic.GenericData.Record(parsed)
    for i, field in enumerate(schema["fields"]):
        value = record[field["name"]]
        if field["type"] == "long":
            value = spark._jvm.java.lang.Long.valueOf(str(value))
        filled.put(i, value)
    out = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().binaryEncoder(out, None)
    avro.generic.GenericDatumWriter(parsed).write(filled, encoder)
    encoder.flush()
    return bytes(out.toByteArray())


def test_reads_what_the_avro_library_writes(spark):
    kinds = {"a": "long", "b": "string", "c": "int", "d": "double", "e": "boolean", "f": ["null", "string"], "g": ["null", "double"]}
    schema = {"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in kinds.items()]}
    rows = [
        (-(2**63), "", 2**31 - 1, 0.1, True, None, 2.5),
        (2**63 - 1, "ü€𝄞" * 100, -(2**31), -1e300, False, "x", None),
        (0, "N1", 0, 0.0, True, "", 0.0),
    ]
    frame = b"\x00\x00\x00\x00\x07"
    values = [frame + _written_by_avro(spark, schema, dict(zip(kinds, row))) for row in rows]
    values.insert(1, frame + b"\x02\x04\xff\xfe")  # made up: its text is not UTF-8 and its record is cut short
    registry = spark.createDataFrame([(7, "app-pageviews-value", 1, json.dumps(schema))], "schema_id int, subject string, version int, schema string")
    got = decode_records(_messages(spark, values), registry).orderBy("offset").collect()
    assert [tuple(r[n] for n in kinds) for r in got if r["error"] is None] == rows
    assert [r["error"] is None for r in got] == [True, False, True, True]


def test_invalid_text_spoils_its_own_message_only(spark):
    good = bytes.fromhex("0000000001" + BODY)
    bad = good.replace(b"SW19", b"SW\xff9")  # made up for the test
    got = decode_records(_messages(spark, [good, bad, good]), _registry(spark)).orderBy("offset").collect()
    assert [r["error"] for r in got] == [None, "invalid UTF-8", None]
    assert [r["postcode"] for r in got] == ["SW19", None, "SW19"]
