"""Quarantined messages come back once, and only if they hold an event."""

import datetime as dt

from pyspark.sql import functions as F

from pageflow.plans import messages, recovery, replay
from pageflow.session import scratch_path
from pageflow.sources.avro import decode_records
from pageflow.sources.tables import app_messages, writer_schemas

KEY = ["topic", "partition", "offset"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_recovered_messages_complete_what_was_decoded(spark, sf001):
    out = scratch_path(spark, "recovery-test")
    found = recovery.quarantine_recovery(spark, sf001, out)
    rows = _rows(found)
    first = decode_records(app_messages(spark, sf001), writer_schemas(spark, sf001).where("schema_id = 1")).where("error is null").select(KEY)
    decoded = messages.decode_avro_messages(spark, sf001).select(KEY)
    assert _rows(first.union(found.where("recovered_as = 'avro'").select(KEY))) == _rows(decoded)
    assert _rows(recovery.quarantine_recovery(spark, sf001, out)) == rows
    assert recovery.recovered_events(spark, out).count() == sum(r[3] is not None for r in rows) > 0
    waiting = recovery.still_quarantined(spark, f"{out}/quarantine", out)
    assert waiting.count() == sum(r[3] is None for r in rows)
    # The bounded counting job reads the recovered events like any capture.
    assert replay.pageview_window_replay(spark, out).agg(F.sum("count")).first()[0] > 0


def test_only_objects_in_valid_text_are_events(spark, sf001):
    # Made-up message bodies, most of them broken on purpose.
    values = [None, b"", b"[1]", b'{"user_id":1} x', b'{"postcode":"\xff"}', b"\x00\x00\x00\x00\x09ab", b'{"user_id":7,"postcode":"N1","timestamp":"5"}', b"{}"]
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("t", 0, i, at, v) for i, v in enumerate(values)], recovery.QUARANTINE_SCHEMA)
    found = {r.offset: r for r in recovery.tried_again(rows, writer_schemas(spark, sf001)).collect()}
    assert {i for i, r in found.items() if r.recovered_as} == {6, 7} and len(found) == len(values)
    assert (found[6].recovered_as, found[6].user_id, found[6].postcode, found[6].timestamp) == ("json", 7, "N1", None)


def test_messages_quarantined_twice_come_back_once(spark, sf001):
    out, at = scratch_path(spark, "recovery-test"), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    copies = spark.createDataFrame([("t", 0, 1, at, b"{}")] * 3, recovery.QUARANTINE_SCHEMA)
    copies.write.parquet(f"{out}/quarantine")
    for _ in range(2):
        recovery.recover(spark, f"{out}/quarantine", out, writer_schemas(spark, sf001))
        assert recovery.recovered_events(spark, out).count() == 1
    assert recovery.still_quarantined(spark, f"{out}/quarantine", out).count() == 0
