"""Settings, topic options and the rule file."""

from pageflow.config import KafkaSettings, PipelineSettings
from pageflow.functions.rules import load_rules
from pageflow.sources.topic import kafka_options


def test_settings_defaults_and_overrides():
    s = PipelineSettings()
    assert (s.window_s, s.close_after_s, s.expire_after_s, s.earliest_valid_s, s.future_drift_s) == (60, 5, 35, 1577836800, 3600)
    t = s.with_(window_minutes=5, allowed_lateness_s=60, as_of_s=None)
    assert (t.window_s, t.expire_after_s) == (300, 65)
    assert t.clock_s() > 1700000000


def test_kafka_options_escape_credentials(monkeypatch):
    monkeypatch.delenv("KAFKA_SASL_USERNAME", raising=False)
    monkeypatch.delenv("KAFKA_SASL_PASSWORD", raising=False)
    # A made-up password with characters that need escaping.
    opts = kafka_options(KafkaSettings("broker:9092", "pageviews-raw", sasl_username="svc", sasl_password='p"a\\ss;word'))
    assert opts["subscribe"] == "pageviews-raw"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert 'password="p\\"a\\\\ss;word";' in opts["kafka.sasl.jaas.config"]


def test_environment_credentials_win(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("KAFKA_SASL_USERNAME", "env-user")
    monkeypatch.setenv("KAFKA_SASL_PASSWORD", "env-pass")
    opts = kafka_options(KafkaSettings("broker:9092", "pageviews-raw", sasl_username="arg-user", sasl_password="arg-pass"))
    assert 'username="env-user"' in opts["kafka.sasl.jaas.config"]


def test_packaged_rules_are_the_built_in_order():
    version, rules = load_rules()
    assert version == 1
    assert [r.reason for r in rules] == ["blank_postcode", "missing_timestamp", "old_timestamp", "future_timestamp"]


def test_changing_a_bound_moves_only_rows_beside_it(spark, tmp_path):
    import json

    from pageflow.functions.rules import reason_from_rules
    from rows import events

    _, rules = load_rules()
    doc = {"version": 2, "rules": [{"reason": r.reason, "predicate": r.predicate, "params": dict(r.params)} for r in rules]}
    doc["rules"][2]["params"]["bound"] = 1600000000
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(doc))
    _, changed = load_rules(path=str(path))
    df = events(spark, [(1, "A", "/p", 1590000000), (2, "A", "/p", 1610000000), (3, "", "/p", 1590000000)])
    a = [r[0] for r in df.select(reason_from_rules(rules, 1715126400)).collect()]
    b = [r[0] for r in df.select(reason_from_rules(changed, 1715126400)).collect()]
    assert a == [None, None, "blank_postcode"]
    assert b == ["old_timestamp", None, "blank_postcode"]
