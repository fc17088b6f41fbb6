"""Surges and collapses planted in made-up hourly counts."""

import datetime as dt

from pageflow.plans import anomalies

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hourly(spark, views_of, days=5):
    rows = [(p, START + dt.timedelta(hours=h), views_of(p, h)) for p in ("N1", "big", "tiny") for h in range(24 * days)]
    return spark.createDataFrame([r for r in rows if r[2]], "postcode string, hour timestamp, views bigint")


def usual(postcode, hour):
    """A daily course with some noise."""
    level = {"N1": 100, "big": 40_000, "tiny": 1}[postcode]
    return level * (1 + hour % 24) // 12 + (hour * 7) % 5 * level // 100


def found(df):
    return {(r.postcode, int((r.hour.timestamp() - START.timestamp()) // 3600), r.kind) for r in df.collect()}


def test_only_planted_hours_are_found(spark):
    # Hour 110 is silent for one postcode; in hour 80 another has a campaign.
    planted = {("N1", 110): 0, ("big", 80): 90_000, ("tiny", 90): 60}
    flagged = found(anomalies.anomalies(hourly(spark, lambda p, h: planted.get((p, h), usual(p, h)))))
    assert flagged == {("N1", 110, "collapse"), ("big", 80, "surge"), ("tiny", 90, "surge")}


def test_first_day_last_hour_and_no_rows(spark):
    assert not found(anomalies.anomalies(hourly(spark, lambda p, h: usual(p, h) * (1 + h % 2 * 5), days=1)))
    # The last hour has only begun.
    assert not found(anomalies.anomalies(hourly(spark, lambda p, h: 1 if h == 119 else usual(p, h))))
    assert not found(anomalies.anomalies(hourly(spark, usual).where("false")))


def test_silence_that_lasts_is_seen(spark):
    silent = found(anomalies.anomalies(hourly(spark, lambda p, h: 0 if p == "N1" and h >= 100 else usual(p, h))))
    assert silent == {("N1", h, "collapse") for h in range(100, 119)}
    assert anomalies.whole_hours(hourly(spark, usual)).groupBy("postcode").count().where("count <> 119").where("postcode <> 'tiny'").count() == 0
