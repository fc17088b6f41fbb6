"""Floods of page views, made up for the test, among visitors who only look like robots."""

from collections import Counter

from rows import events

from pageflow.plans import robots

T = 1_714_953_600  # a full minute


def test_only_fast_and_widespread_visitors_are_robots(spark):
    rows = [(1, f"P{i % 5}", "w", T + i) for i in range(30)]  # 30 views in 5 postcodes
    rows += [(2, f"P{i % 4}", "w", T + i) for i in range(59)]  # fast, but in 4 postcodes
    rows += [(3, f"P{i}", "w", T + 3 * i) for i in range(29)]  # widespread, but slow
    rows += [(4, f"P{i % 9}", "w", T + 45 + i) for i in range(29)]  # two half minutes
    rows += [(None, f"P{i}", "w", T) for i in range(99)]
    rows += [(1, "P1", "w", T + 600)]
    made = events(spark, rows)
    found = robots.flooding_visitors(made).collect()
    assert [(r.user_id, r.flood_minutes, r.most_views, r.most_postcodes, r.views) for r in found] == [(1, 1, 30, 5, 31)]
    assert found[0].first_flood == found[0].last_flood
    left = robots.without_visitors(made, robots.flooding_visitors(made))
    assert left.columns == made.columns
    assert Counter(r.user_id for r in left.collect()) == {2: 59, 3: 29, 4: 29, None: 99}
    assert robots.flooding_visitors(made.where("false")).count() == 0


def test_only_fast_visitors_are_looked_at(spark):
    made = events(spark, [(1, "P", "w", T + i) for i in range(30)] + [(1, "P", "w", T + 600)] + [(2, "P", "w", T + 31 + i) for i in range(58)] + [(None, "P", "w", T)] * 40)
    assert Counter(r.user_id for r in robots.events_of_fast_visitors(made).collect()) == {1: 31}
