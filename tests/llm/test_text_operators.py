"""The text operators against slow, direct versions, on rows made up for the tests."""

import os
import random
import sys
import time
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
import brute

from pageflow.llm import contamination, exact_copies, packing, personal_data, quality, repeats, simhash, token_files, toxicity, warc
from pageflow.llm.components import components
from pageflow.llm.queries import tokenizer_path
from pageflow.llm.tokenizing import Encoder

SCHEMA = "doc_id bigint, text string, score string, n_words int"


def _documents():
    """Nulls, blanks, ties, copies, a long text and shared passages, all made up."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(120)
    texts = [None, "", " ", "\n\t", "one", "One  two", "one two", prose(20_000), "a" * 1500, "don't  stop   <|endoftext|> \n \n now"]
    texts += [prose(rng.randint(1, 300)) for _ in range(25)]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(6)] + [passage] * 5
    base = prose(400)
    texts += [base, base + " x", base.upper(), base.replace(" ", "\n")]
    return list(enumerate(texts, 3))


DOCS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in DOCS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return {tuple(row) for row in df.collect()}


def test_near_groups(docs, none):
    got = _rows(simhash.near_groups(docs))
    assert {(i, f"{p % 2**64:016x}", c) for i, p, c in got} == brute.near_groups(DOCS)
    assert simhash.near_groups(none).count() == 0


def test_every_few_bits_escape_some_mask():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(i, 64))


def test_close_fingerprints_are_linked(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(50)}
    for value in list(values):
        values |= {value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(4)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    for distance in (1, 2):
        links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance]
        found = _rows(components(simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance)))
        assert found == {(n, r) for n, r in brute.roots(signed, links).items() if n != r}


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = _rows(components(spark.createDataFrame(links, "x bigint, y bigint")))
    assert found == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_encoder_cuts_change_nothing():
    encoder = Encoder(tokenizer_path())
    rng = random.Random(3)
    texts = ["".join(rng.choices(" \n\tab',.1é　 !", k=rng.randint(0, 30))) for _ in range(3000)]
    assert encoder.encode(texts) == encoder.encode_whole(texts)


def test_token_files(docs, none):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    got = token_files.round_trip(docs, tokenizer_path(), 2).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert _rows(got) == brute.token_rows(DOCS, tokenizer, 2)
    assert token_files.round_trip(none, tokenizer_path(), 2).count() == 0


def test_repeated_strings(docs, none):
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, brute.hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(docs).collect()}
    assert got == brute.repeats(DOCS)
    assert sum(r[2] for r in got) > 0
    assert repeats.remove_repeats(none).count() == 0


def test_repeated_passages_go_and_other_text_stays(spark):
    # Texts made up for the test. Each passage has over 50 words; the shortest is one byte too short to go.
    rng = random.Random(8)

    def prose(size):
        return " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(size // 7 + 1))[:size]

    texts = [prose(size) for size in (10, 400, 3000)]
    left = [(0, text) for text in texts]
    for size in (399, 400, 401, 900):
        passage = prose(size)
        for mark in "xy":
            before, after = prose(500) + mark, mark + prose(700)
            texts.append(before + passage + after)
            left.append((size, before + after) if size >= 400 else (0, texts[-1]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.n_removed, r.kept.decode()) for r in repeats.remove_repeats(docs).collect()}
    assert got == dict(enumerate(left))


def test_cover_has_every_difference():
    cover = repeats.difference_cover()
    assert {(a - b) % repeats.PERIOD for a in cover for b in cover} == set(range(repeats.PERIOD))


def test_benchmark_passages(spark, docs, none, monkeypatch):
    texts = dict(DOCS)
    long = next(t for t in texts.values() if t and len(t) > 10_000).split()
    items = [(1, " ".join(long[50:90])), (10, "ONE, two!"), (2, " ".join(long[60:75])), (3, None), (4, "..."), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block in (contamination.BLOCK_BYTES, 100):  # in one block, and in several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        found = contamination.find_passages(docs, benchmark, ["doc_id"]).withColumn("n_hit", contamination.words_hit())
        got = {(r.doc_id, r.n_words, r.n_hit, tuple(sorted({m.item_id for m in r.matches}))) for r in found.collect()}
        want = {r[:3] for r in brute.leaks(DOCS, items)}
        assert {r[:3] for r in got} == want
        assert sum(len(r[3]) for r in got) == sum(r[3] for r in brute.leaks(DOCS, items))
    assert contamination.find_passages(none, benchmark, ["doc_id"]).count() == 0
    assert contamination.find_passages(docs, none.selectExpr("doc_id as item_id", "text"), ["doc_id"]).where("size(matches) > 0").count() == 0


def test_exact_copies(spark, docs, none):
    assert _rows(exact_copies.copy_groups(docs)) == brute.copies(DOCS)
    assert exact_copies.copy_groups(none).count() == 0
    odd = exact_copies.copy_groups(spark.createDataFrame([(None, "a"), (4, "a"), (None, None)], "doc_id bigint, text string"))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in odd.collect()} == {(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)}


def test_packing(docs, none):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_path()).collect():
        assert r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    whole = Encoder(tokenizer_path()).encode_whole([t or "" for _, t in DOCS])
    assert {i: b"".join(p for _, p in sorted(parts)) for i, parts in pieces.items()} == {i: ids + bytes(4) for (i, _), ids in zip(DOCS, whole, strict=True)}
    assert packing.pack(none, tokenizer_path()).count() == 0


def test_balanced_windows():
    rng = random.Random(2)
    sizes = [rng.randint(1, 300) for _ in range(400)]
    sums = [sum(sizes[i] for i in window) for window in packing.balance(sizes, 60)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 30


def test_personal_data(spark, none):
    # Invented people and numbers.
    rows = [(i, f"text {i} dial desk +1 (555) 010-{1000 + i} or a.b{i}@mail.example.com, 10.0.0.{i * 40} 4111 1111 1111 1111") for i in range(9)]
    rows += [(20, "please dial desk 555-0199 now"), (21, None), (22, ""), (23, "a@b.co_x@y.org 1.2.3.4.5.6.7.8 +1 2"), (24, "1" * 30_000)]
    found = {r.doc_id: r for r in personal_data.find(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    got = set()
    for i, r in found.items():
        spans = [f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.known]
        counts = [sum(s.kind == k for s in r.known) for k in range(4)]
        got.add((i, *counts, brute.hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert got == brute.personal(rows)
    assert [(personal_data.KINDS[s.kind], s.start, s.end) for s in found[20].learned] == [("phone", 17, 25)]
    assert personal_data.find(none).count() == 0


def test_many_numbers_in_one_text_take_seconds(spark):
    """A made-up table of figures with an address at either end, over many lists of matches."""
    text = "a.b@mail.example.com " + " ".join(f"row {i} {i * 37}" for i in range(100_000)) + " c.d@mail.example.com"
    began = time.time()
    row = personal_data.find(spark.createDataFrame([(1, text), (2, "a@b.example " * 2000)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(s.kind, s.start, s.end) for s in row[0].known] == [(0, 0, 20), (0, len(text) - 20, len(text))]
    assert [s.start for s in row[1].known] == list(range(0, 24_000, 12))
    assert time.time() - began < 60


def test_label_counts_after_any_word(spark):
    """Made-up numbers: each stands after "tel:", and that after another word each time."""
    rows = [(i, f"word{chr(97 + i)} tel: +49 30 12345{i:02}") for i in range(8)] + [(20, "office tel: 5550-1234")]
    # "of" stands before several kinds, so a number after it is nothing yet.
    rows += [(30 + i, f"word{chr(97 + i)} of " + (f"10.0.0.{i}" if i % 2 else f"a{i}@mail.example.com")) for i in range(12)] + [(50, "sum of 7086638319846192")]
    found = {r.doc_id: r.learned for r in personal_data.find(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(personal_data.KINDS[s.kind], s.start, s.end) for s in found[20]] == [("phone", 12, 21)]
    assert not any(spans for i, spans in found.items() if i != 20)


def test_archive(spark):
    # Invented sites.
    urls = ["https://www.a.org/x", "http://b.a.org/?q=1\n2", None, "", "no address"]
    pages = [(i, urls[i % 5], [None, "", "<p>é</p>", f"<p>{i}</p>"][i % 4]) for i in range(60)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    least = {}
    for i, _, html in pages:
        least[html or ""] = max(i, least.get(html or "", 0))
    want = {(i, u, "response" if least[h or ""] == i else "revisit", None if least[h or ""] == i else least[h or ""], len((h or "").encode())) for i, u, h in pages}
    archives = warc.write_archive(table)
    found = warc.look_up(table, archives).collect()
    assert {(r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes) for r in found} == want and len(found) == len(pages)
    assert all(r.payload.decode() == (pages[r.page_id][2] or "") for r in found if r.record_type == "response")
    one = warc.look_up(spark.createDataFrame([("https://www.a.org/x",)], "url string"), archives)
    assert {r.page_id for r in one.collect()} == {i for i, u, _ in pages if u == urls[0]}
    assert warc.look_up(table, warc.write_archive(table.where("false"))).count() == 0


def _labelled(spark, rng):
    """Made-up texts, a third of them with insults or shouting."""
    words = ["".join(rng.choices("etaoin", k=5)) for _ in range(200)]
    rows = []
    for i in range(240):
        text, bad = rng.choices(words, k=80), i % 3 == 0
        if bad:
            text[10:30] = [f"{w.upper()}!!" for w in rng.choices(["fool", "dunce"], k=20)]
        rows.append((i, " ".join(text), int(bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, bad int")


def test_classifiers_on_unseen_rows(spark, docs, none):
    table = _labelled(spark, random.Random(4))
    labels = table.where("doc_id % 4 > 0").selectExpr("doc_id", "bad as toxic", "1 - bad as quality")
    unseen = table.where("doc_id % 4 = 0")
    toxic = toxicity.score(unseen, toxicity.fit(table, labels), ["bad"]).collect()
    assert all((r.score >= 0.7) == r.bad for r in toxic)
    model = quality.fit(table, labels)
    assert all((r.score >= 0.5) == (not r.bad) for r in quality.score(unseen, model, ["bad"]).collect())
    for module, column in ((toxicity, "toxic"), (quality, "quality")):
        for fitted in (module.fit(table, labels), module.fit(table, labels.where("false")), module.fit(none, labels)):
            scored = module.score(docs, fitted, docs.columns)
            assert [f.dataType.typeName() for f in scored.schema if f.name == "score"] == ["double"]
            assert all(0 <= r.score <= 1 for r in scored.collect()), column
            assert module.score(none, fitted, ["doc_id"]).count() == 0


def test_toxic_words_count_whole_in_any_script(spark):
    """Made-up texts: the insult begins like every other word, and unseen ones have a capital."""
    rng = random.Random(5)
    others = ["ду" + "".join(rng.choices("аеиклмнорст", k=5)) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(others, k=8) + ["дурень" if i < 80 else "Дурень"] * (i % 2) * 4), i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score(table, toxicity.fit(table, table.where("doc_id < 80")), ["doc_id", "toxic"]).where("doc_id >= 80")
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored.collect())


def test_all_equally_near_examples_vote(spark):
    """Made-up texts: 30 toxic examples are the same."""
    table = spark.createDataFrame([(i, "you fool" if i < 30 else f"good day {i}", int(i < 30)) for i in range(60)], "doc_id bigint, text string, toxic int")
    row = toxicity.score(table.where("doc_id = 0"), toxicity.fit(table, table), ["doc_id"]).first()
    assert row.score == 1 and sorted(row.evidence) == list(range(30))


def test_rare_toxic_words_count(spark):
    """Made-up texts: one insult stands in most toxic examples, another in five of them."""
    rows = [(i, f"day{i % 7} " + ("gudgeon" if i < 5 else "fool" if i < 100 else "friend"), int(i < 100)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    unseen = spark.createDataFrame([(1000, "what a gudgeon")], "doc_id bigint, text string")
    row = toxicity.score(unseen, toxicity.fit(table, table), ["doc_id"]).first()
    assert row.score == 1 and sorted(row.evidence) == list(range(5))
