"""Finds personal data by fixed forms and by the words that introduce it.

Addresses, numbers and the like have forms that expressions can describe. Others are
known by their context only. Starting from the first kind, the method learns: words
that stand before many different known identifiers form a pattern, be it the last word
or the last two, and whatever looks like an identifier after a trusted pattern is one too. These finds lend trust to
further patterns, for a few rounds. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.session import saved

# Possessive forms of the plain expressions: they match the same text in linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may be an identifier of unknown form: a word with a digit or an at sign, and
#: the groups of digits that follow it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[(0-9][0-9().-]*+(?!\S))*+"

KINDS = ("email", "ip", "card", "phone")

ROUNDS = 3
#: A pattern is trusted if it stands before so many different known identifiers,
#: and if they make up this share of all candidates that follow it.
LEAST_SEEDS = 5
TRUSTED = 0.8
CONTEXT_WORDS = 2
#: Matches are gathered in lists of this length first. An array is copied whenever it
#: grows, so a single list would take time in the square of its length.
_PART = 300

_SPAN = "struct<start: int, end: int, value: string, before: string>"

# Which matches count, by kind.
_VALID = {
    "email": "true",
    "ip": "forall(split(x.value, r'\\.'), p -> length(trim(leading '0' from p)) <= 3 and try_cast(concat('0', trim(leading '0' from p)) as int) <= 255)",
    "card": "length(translate(x.value, ' -', '')) between 13 and 19 and luhn_check(translate(x.value, ' -', ''))",
    "phone": "length(regexp_replace(x.value, r'[^0-9]', '')) between 9 and 15",
}
# What a text must hold to be worth a search.
_HINT = {"email": "contains(content, '@')", "ip": "content rlike '[0-9]'", "card": "content rlike '[0-9]'", "phone": "contains(content, '+')"}


def _occurrences(pattern: str, hint: str, before: str = "''") -> str:
    """Each match in ``content`` with its place in code points, as an SQL expression.

    Splitting at the pattern gives the text between the matches, and so their places.
    ``before`` may be made from ``m.`0```, the text since the last match.
    """
    start = "a.at + length(m.`0`)"
    span = f"struct({start} as start, {start} + length(m.`1`) as end, m.`1` as value, {before} as before)"
    none = f"cast(array() as array<{_SPAN}>)"
    part = (
        f"aggregate(part, struct(all.at as at, {none} as found), "
        f"(a, m) -> struct({start} + coalesce(length(m.`1`), 0) as at, if(m.`1` is null, a.found, array_append(a.found, {span})) as found))"
    )
    parts = f"transform(sequence(0, (size(ms) - 1) div {_PART}), i -> slice(ms, i * {_PART} + 1, {_PART}))"
    # A transform over one element names a value, so that it is computed once.
    return (
        f"if({hint}, transform(array(arrays_zip(split(content, r'{pattern}', -1), regexp_extract_all(content, r'{pattern}', 0))), "
        f"ms -> aggregate({parts}, struct(0 as at, cast(array() as array<array<{_SPAN}>>) as found), "
        f"(all, part) -> transform(array({part}), p -> struct(p.at as at, array_append(all.found, p.found) as found))[0], "
        f"all -> flatten(all.found)))[0], {none})"
    )


def _known() -> Column:
    """All valid matches of fixed form, as kind number, start and end."""
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    parts = [
        f"transform(filter({_occurrences(patterns[kind], _HINT[kind])}, x -> {_VALID[kind]}), x -> struct({i} as kind, x.start as start, x.end as end))"
        for i, kind in enumerate(KINDS)
    ]
    return F.expr(f"concat({', '.join(parts)})")


def _candidates() -> Column:
    before = rf"lower(trim(substring_index(rtrim(regexp_replace(m.`0`, r'\s+', ' ')), ' ', -{CONTEXT_WORDS})))"
    return F.expr(_occurrences(CANDIDATE, "content rlike '[0-9@]'", before))


def _with_known_kind(found: DataFrame) -> DataFrame:
    """Each candidate as a row, with the ``kind`` of a known match that it overlaps.

    Known matches that begin before a candidate ends overlap it if the last of them to
    end does so behind its start.
    """
    found = found.where("doc_id is not null")
    candidates = found.select("doc_id", F.inline("candidates")).where("before <> ''").select("*", F.col("end").alias("place"), F.lit(None).cast("int").alias("of_kind"))
    known = found.select("doc_id", F.inline("known")).selectExpr("doc_id", "start", "end", "null as value", "null as before", "start as place", "kind as of_kind")
    earlier = Window.partitionBy("doc_id").orderBy("place", F.isnotnull("of_kind")).rowsBetween(Window.unboundedPreceding, -1)
    ends = [F.max(F.when(F.col("of_kind") == i, F.col("end"))).over(earlier) for i in range(len(KINDS))]
    kind = F.coalesce(*(F.when(end > F.col("start"), F.lit(i)) for i, end in enumerate(ends)))
    return candidates.union(known).withColumn("kind", kind).where("of_kind is null").drop("place", "of_kind")


def _by_pattern(places: DataFrame) -> DataFrame:
    """``places`` once for the words in ``before`` and once for the last of them, after a space.

    A label such as "tel:" thus counts by itself, whatever word it follows.
    """
    return places.withColumn("before", F.explode(F.expr(r"array(before, concat(' ', regexp_extract(before, r'\S+$', 0)))")))


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """Patterns that mostly introduce identifiers, with their ``share`` and the kind of these.

    ``seen`` has a row for each ``before`` and ``value`` that stand together, and the
    ``kind`` of values known from the start. Patterns and values form a graph. In each
    round patterns gain trust from their values, and values from their patterns. For a
    last word only values of its main kind count: "of" may stand before any kind, and so
    says nothing about the next number.
    """
    of_one_kind = F.greatest(*(F.sum(F.when(F.coalesce("kind", F.lit(-1)) == i, F.col("trust")).otherwise(0.0)) for i in range(len(KINDS))))
    trust = F.when(F.col("before").startswith(" "), of_one_kind).otherwise(F.sum("trust"))
    edges = seen.groupBy("before", "value").agg(F.max("kind").alias("kind")).withColumn("trust", F.col("kind").isNotNull().cast("double"))
    for last in [False] * (ROUNDS - 1) + [True]:
        edges = saved(edges)
        share = (trust / F.count("*")).alias("share")
        patterns = edges.groupBy("before").agg(share, trust.alias("seeds"), F.mode("kind", deterministic=True).alias("learned"))
        patterns = patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("share") >= TRUSTED)).select("before", "share", "learned")
        if last:
            return patterns.select("before", "share", F.col("learned").alias("kind"))
        values = edges.join(patterns, "before").groupBy("value").agg(F.max("share").alias("share"), F.max_by("learned", "share").alias("learned"))
        edges = edges.join(values, "value", "left").select(
            "before", "value", F.coalesce("kind", "learned").alias("kind"), F.greatest("trust", F.coalesce("share", F.lit(0.0))).alias("trust")
        )
    raise AssertionError("at least one round")


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data in each text.

    ``known`` lists what has a fixed form and ``learned`` what context gave away, each
    as structs of kind (its place in ``KINDS``), start and end in code points, in that
    order. Nulls count as empty texts and have none. A row without an id has only
    known data, and rows that share an id share what was learned, so ids should be
    unique. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("content"))
    found = saved(texts.select("doc_id", F.array_sort(_known()).alias("known"), _candidates().alias("candidates")))
    places = _with_known_kind(found)
    patterns = trusted_patterns(_by_pattern(places.select("before", "value", "kind")))
    new = _by_pattern(places.where("kind is null").drop("kind")).join(patterns, "before")
    # Where both patterns are trusted, the surer one names the kind, or else the one of all words.
    new = new.groupBy("doc_id", "start", "end").agg(F.max_by("kind", F.struct("share", ~F.col("before").startswith(" "))).alias("kind"))
    learned = new.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("learned"))
    nothing = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return found.select("doc_id", "known").join(learned, "doc_id", "left").withColumn("learned", F.coalesce("learned", nothing))


def rendered(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")
