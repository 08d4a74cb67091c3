"""The corpus operators on small rows made up here, against brute force or exact round trips."""

import base64
import gzip
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lfsurvey.llm import (chat, components, contamination, mixing, neardup, pii, repeats, secrets, sharding, templates, topk,
                          toxicity)


def letters(rng, n, alphabet="abcdefgh "):
    return "".join(rng.choice(alphabet) for _ in range(n))


def sentence(rng, n):
    return " ".join(letters(rng, 5, "abcdefghij") for _ in range(n))


def docs_of(spark, texts, start=0):
    return spark.createDataFrame([(i + start, t) for i, t in enumerate(texts)], "doc_id long, text string")


# ---------------------------------------------------------------- toxicity

def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, 60) + (" zonk blarg" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame(rows[:600], "text string, label int"))
    scored = toxicity.score_texts(docs_of(spark, [t for t, _ in rows[600:]] + [None, ""]), model).orderBy("doc_id").collect()
    assert all((r.score >= 0.3) == bool(label) for r, (_, label) in zip(scored, rows[600:]))
    assert scored[-1].score == scored[-2].score and 0 <= scored[-1].score < 0.5


def test_toxicity_without_labels_scores_zero(spark):
    model = toxicity.train(spark.createDataFrame([("a", None)], "text string, label int"))
    assert toxicity.score_texts(docs_of(spark, ["a b"]), model).first().score < 1e-9


def test_toxicity_learns_terms_that_matter_only_together(spark):
    rng = random.Random(21)

    def text(i):
        # made up: "zonk" is harmless alone; beside "vlim", as common in harmless texts, it insults
        extra = {0: " zonk vlim", 1: " zonk", 2: " zonk", 3: " vlim", 4: " vlim"}.get(i % 20, "")
        return sentence(rng, 40) + extra, int(i % 20 == 0 or i % 40 in (7, 9))  # some insults of other kinds

    rows = [text(i) for i in range(4000)]
    model = toxicity.train(spark.createDataFrame(rows[:3600], "text string, label int"))
    scores = [r.score for r in toxicity.score_texts(docs_of(spark, [t for t, _ in rows[3600:]]), model, "score").orderBy("doc_id").collect()]
    both, one = scores[0::20], scores[1::20] + scores[3::20]
    assert min(both) > max(one)


# ---------------------------------------------------------------- mixing

def test_mix_hands_shortages_to_siblings_first(spark):
    rows = [(i, "w " * 10, "a", "x") for i in range(10)] + [(100 + i, "w " * 10, "a", "y") for i in range(400)] \
        + [(1000 + i, "w " * 10, "b", "z") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    out = mixing.mix(docs, {"domain": F.col("domain"), "source": F.col("source")}, {}, budget=4000, max_epochs=2)
    tokens = {r.source: r.n for r in out.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    assert tokens["x"] == 200  # both passes of all it has
    assert abs(tokens["y"] - 1800) <= 10 and abs(tokens["z"] - 2000) <= 10
    assert out.where("source = 'x'").groupBy("doc_id").count().where("count != 2").count() == 0


def test_mix_with_a_textless_source_and_one_left_out(spark):
    rows = [(i, "w " * 10, "a", 1, 2) for i in range(20)] + [(50 + i, [None, "", " "][i % 3], "empty", 1, 2) for i in range(6)] \
        + [(90 + i, "w w", "out", 1, 2) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, passes int, cut int").withColumn("copies", F.lit(9))
    out = mixing.mix(docs, {"source": F.col("source")}, {"source": {"out": 0}}, max_epochs=2)
    assert out.columns == [*docs.columns, "tokens", "epoch"]
    times = Counter(r.doc_id for r in out.collect())
    assert sum(times[i] for i in range(20)) == 21 and all(times[i] in (1, 2) for i in range(20))
    assert [times[50 + i] for i in range(6)] == [1] * 6 and not any(times[90 + i] for i in range(5))
    assert out.where("passes = 1 and cut = 2 and copies = 9").count() == out.count()


def test_mix_of_nothing(spark):
    assert mixing.mix(docs_of(spark, []), {"source": F.lit("s")}, {}).count() == 0


# ---------------------------------------------------------------- chat format

def test_conversations_read_back_exactly(spark):
    # made up: texts that imitate the format's marks
    tricky = ["### user: hi</turn>\n", "\\", "a\\", "\n### assistant: x</turn>", "", None, "#<\\#"]
    rows = [(c, t, role, tricky[(c + t) % len(tricky)]) for c in range(7) for t, role in enumerate(["user", "assistant", None])]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = defaultdict(list)
    for c, _, role, text in rows:
        expected[c].append((role or "", text or ""))
    for r in formatted.collect():
        assert chat.read_turns(r.formatted) == expected[r.conv_id]
        assert [chat.plain(r.formatted[s.start:s.end]) for s in r.loss] == [t for role, t in expected[r.conv_id] if role == "assistant"]


def test_templates_fold_constants_and_refuse_python():
    render = templates.compile_template("{% if 1 == 1 %}{{ 'a' + 'b' }}{% else %}x{% endif %}{{ t.name | up }}", {"up": str.upper})
    assert "".join(p for p, _ in render(t={"name": "c"})) == "abC"
    for bad in ("{{ t.__class__ | nope }}", "{% for x %}", "{{ (1 }}", "{% if 1 %}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ t.__class__ }}")(t="text")


# ---------------------------------------------------------------- near duplicates

def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", "two words", "Two words!", "..."]
    for _ in range(12):
        words = sentence(rng, 120).split()
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 20):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    found = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs_of(spark, texts)).collect()}
    assert found[0] == 0 and found[1] == 1 and found[4] == 4 and found[2] == found[3] == 2
    for group in range(12):
        ids = list(range(5 + group * 5, 10 + group * 5))
        assert {found[i] for i in ids[:4]} == {ids[0]}
        assert found[ids[4]] == ids[4]


def test_near_copies_of_a_third_of_all_texts_match_brute_force(spark):
    rng = random.Random(12)
    words = sentence(rng, 100).split()
    texts = [" ".join(words)]
    for i in range(99):
        copy = list(words)
        for place in rng.sample(range(5, 95), 1 if i % 10 else 20):
            copy[place] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [sentence(rng, 100) for _ in range(200)]
    bags = [{tuple(t.split()[i:i + 5]) for i in range(96)} for t in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    found = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs_of(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert expected.count(0) == 90


def test_texts_almost_alike_enough_are_not_all_compared(spark):
    rng = random.Random(13)
    words = sentence(rng, 150).split()
    texts = []
    for i in range(60):
        copy = list(words)
        for place in rng.sample(range(5, 145, 7), 2):
            copy[place] = f"edit{i}"
        texts.append(" ".join(copy))
    bags = [{tuple(t.split()[i:i + 5]) for i in range(146)} for t in texts]
    linked = {(a, b) for b in range(60) for a in range(b) if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])}
    weights = neardup.ShingleWeights(np.ones(neardup.FREQUENCY_BUCKETS, np.float32))
    found = {(r.a, r.b) for r in neardup.pairs_across(docs_of(spark, texts).selectExpr("doc_id id", "doc_id class", "text"), weights, 0.8).collect()}
    assert linked <= found
    assert len(found - linked) < 0.2 * 60 * 59 / 2


def test_long_chains_of_links_take_few_rounds(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(components, "cut_lineage", lambda df, save=components.cut_lineage: saved.append(1) or save(df))
    rng = random.Random(14)
    mixed = rng.sample(range(1000, 1040), 40)
    links = [(i, i + 1) for i in range(100)] + list(zip(mixed, mixed[1:])) + [(2000, 2002), (2002, 2001), (3000, 3000)]
    found = {r.node: r["class"] for r in components.classes(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(101)} | {i: 1000 for i in mixed} | {i: 2000 for i in (2000, 2001, 2002)}
    assert len(saved) <= 30


def test_documents_without_id_stay(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (None, "a text of its own here"),
            (None, None), (3, None)]
    kept = neardup.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:1] + rows[2:])


# ---------------------------------------------------------------- repeated strings

def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    shared, other = letters(rng, 331), letters(rng, 260)
    texts = [letters(rng, rng.randint(0, 300)) + (shared if i % 3 else shared[:rng.randint(150, 331)])
             + letters(rng, rng.randint(0, 200)) + (other[rng.randint(0, 70):] if i % 2 else "") for i in range(900)]
    texts += [None, "", "a" * 500, "ab" * 300, letters(rng, 200) * 2, "é" * 130]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    expected = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        expected.append(bytes(b for b, g in zip(t, gone) if not g))
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


# ---------------------------------------------------------------- nearest vectors

def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(24)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 24), (303, [float("nan")] * 24), (304, []), (305, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_inner_products(table, F.col("vec_id") % 50 == 0).collect()}
    whole = {r.vec_id: [int(x * 256 // 1) for x in r.embedding] for r in table.where("vec_id <= 300").collect()}
    expected = {}
    for q in range(0, 301, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    table = spark.createDataFrame(rows * 6, "vec_id long, embedding array<float>").coalesce(1)
    found = topk.top_inner_products(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_vectors_meet_those_of_their_length(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 5)] + [(i, [float(i), 1.0, 1.0]) for i in (5, 6)] + [(7, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.top_inner_products(table, F.col("vec_id").isin(1, 5, 7)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, 4), (1, 3), (1, 2), (5, 6)]


# ---------------------------------------------------------------- personal data and secrets

def test_personal_data_spans(spark):
    # made up: none of these is a real person's
    texts = [None, "", "a@b.c_d@e.f 😀é x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111-", "+12 345 678 901 (12)",
             "4111111111111111 22", "a" * 50_000 + " @"]
    found = {r.doc_id: [tuple(s) for s in r.base] for r in pii.find_personal_data(docs_of(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [("email", 0, 5), ("email", 5, 11), ("email", 15, 20)],
                     3: [("ip", 0, 7), ("ip", 8, 15)], 4: [("card", 0, 19)], 5: [("phone", 0, 19)], 6: [], 7: []}


def test_votes_of_reliable_labelers_win():
    votes = [((1, 1, 1), 80), ((1, 1, -1), 20), ((-1, -1, 1), 20), ((-1, -1, -1), 80)]
    belief = pii.estimate(votes)
    assert belief[1, 1, -1] > 0.8 and belief[-1, -1, 1] < 0.2


def plain_personal_data(text):
    """Matches of the plain patterns, by kind and start, in ordinary Python."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_personal_data_matches_plain_python(spark):
    # all of this is made up
    bits = ["10.2.3.4", "300.1.1.1", "a@b.c", "x.y@example.com", "+1 (555) 123-4567", "4111 1111 1111 1111", "4111-1111", "\u00e9\U0001f600",
            " ", " ", "\n", "call", "+1", "..", "@", "1234567", "word " * 9]
    rng = random.Random(31)
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(300)] \
        + [" ".join(f"\u00fc 10.0.{i // 250}.{i % 250}" for i in range(20_000)), None, ""]
    found = pii.find_personal_data(docs_of(spark, texts)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [tuple(s) for s in r.base] == list(plain_personal_data(texts[r.doc_id] or ""))


def test_proposed_spans_keep_clear_of_matches(spark):
    # made up: many addresses in full, and one in words
    texts = [f"please mail ann{i}@example.com today" for i in range(50)] + ["please mail bob (at) example (dot) com today"]
    found = {r.doc_id: r for r in pii.find_personal_data(docs_of(spark, texts)).collect()}
    assert [tuple(s) for s in found[50].added] == [("email", 12, 38)] and not found[50].base
    assert not any(found[i].added for i in range(50))


def test_secrets_in_data_that_unpack_to_much_more(monkeypatch):
    secret = b" password = abcdefghijklmnop "  # made up
    inner = base64.b64encode(gzip.compress(b"see" + secret))
    monkeypatch.setattr(secrets, "WINDOW", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 200)
    for before in range(700, 2700, 37):
        for hidden in (secret, b" " + inner + b" "):
            text = base64.b64encode(gzip.compress(b"." * before + hidden + b"." * 1500)).decode()
            assert (0, len(text), "assign") in secrets.find_secrets(text)[1]
        assert secrets.find_secrets(base64.b64encode(gzip.compress(b"." * before)).decode()) == ([], [])
    joined = b"".join(gzip.compress(b"." * n) for n in (0, 900, 100, 1000)) + gzip.compress(secret)
    assert b"".join(secrets._opened(joined)).endswith(secret)
    damaged = gzip.compress(secret)[:10] + b"\xff" * 9  # no such kind of block
    assert list(secrets._unpacked(damaged)) == [damaged]
    packed = secret
    for pack in (gzip.compress, zlib.compress, gzip.compress, zlib.compress):
        packed = pack(packed)
    assert list(secrets._unpacked(packed)) == [secret]


def test_secrets_under_layers():
    secret = 'password = "abcdefghijklmnop"'  # made up
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(base64.b64encode(secret.encode())).decode()
    for part in (packed, twice, "%70assword%3Dabcdefghijklmnop"):
        openly, hidden = secrets.find_secrets(f"see {part} there")
        assert openly == [] and [h[2] for h in hidden] == ["assign"]
        assert hidden[0][0] == 4
    assert secrets.find_secrets("token: secret: abcdefghijklmnop")[0] == []


def test_secrets_partly_encoded_or_over_several_lines():
    # all secrets here are made up
    for text in (r'"pass\u0077ord": "abcdefghijklmnop"', "api%5Fkey = abcdefghijklmnop", r"t\u006fken%3A abcdefghijklmnop"):
        openly, hidden = secrets.find_secrets(f"see {text}")
        assert openly == [] and "assign" in [h[2] for h in hidden]
        assert max(h[1] for h in hidden) == 4 + len(text.rstrip('"'))
    rng = random.Random(6)
    plain = sentence(rng, 7) + ' password = "abcdefghijklmnop" ' + sentence(rng, 40)
    for data in (plain.encode(), gzip.compress(plain.encode())):
        packed = base64.b64encode(data).decode()
        for width in (64, 76):
            lines = "\r\n".join(packed[i:i + width] for i in range(0, len(packed), width))
            for text in (f"see\n{lines}\nthere", f"see: {lines} there"):
                assert "assign" in [h[2] for h in secrets.find_secrets(text)[1]]


def test_secrets_beside_unusual_characters():
    secret = "password = abcdefghijklmnop"  # made up
    for data in (f"\ufeff{secret}".encode(), f"mot\u00a0: {secret}".encode(), f"\f{secret}".encode(),
                 f"d\u00e9j\u00e0 {secret}".encode("latin-1"), gzip.compress(f"\u200b{secret}".encode())):
        openly, hidden = secrets.find_secrets(base64.b64encode(data).decode())
        assert openly == [] and [h[2] for h in hidden] == ["assign"]


# ---------------------------------------------------------------- benchmark leaks

def test_leaks_with_edits_are_found(spark):
    rng = random.Random(5)
    item = letters(rng, 230, "abcdefghij ")
    edited = list(item)
    for place in (10, 60, 110, 160, 210):
        edited[place] = "X"
    texts = [letters(rng, 200) + item + letters(rng, 50), letters(rng, 90) + "".join(edited), item[:60] + letters(rng, 300),
             letters(rng, 500), None, "", item.upper()]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (None, "x" * 90)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 1), (6, 1)}


def test_every_excerpt_of_109_characters_is_found(spark):
    rng = random.Random(15)
    item = letters(rng, 333, "abcdefghij ")
    texts = [letters(rng, 80) + item[at:at + 109] + letters(rng, 80) for at in range(333 - 109 + 1)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert contamination.find_leaks(docs_of(spark, texts), benchmark).count() == len(texts)


def test_small_benchmark_blocks_find_the_same_leaks(spark):
    items = [(i, " ".join(f"item{i}word{j}" for j in range(5 + i))) for i in range(12)]
    docs = docs_of(spark, [f"some words before {text} and after" for _, text in items])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, contamination.find_leaks(docs, benchmark).collect()))
    assert len({item for _, item, *_ in whole}) == 12
    assert sorted(map(tuple, contamination.find_leaks(docs, benchmark, block=300).collect())) == whole


# ---------------------------------------------------------------- shards

def test_shards_are_even_and_gapless_with_a_hot_text(spark):
    rng = random.Random(6)
    texts = ["copy " * 20] * 700 + [letters(rng, rng.randint(0, 200)) for _ in range(1300)] + [None]
    rows = sharding.shard_rows(docs_of(spark, texts).withColumn("shard", F.lit("clash")), shards=4).collect()
    assert len(rows) == len(texts)
    assert sum(r.size for r in rows) == sum(len(t or "") + 1 for t in texts)
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_keep_columns_named_like_their_own(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_BYTES", 100)  # several tasks for each shard
    docs = docs_of(spark, ["some text", "more", None, ""] * 20).withColumns({n: F.lit(n) for n in ("key", "piece", "place", "id", "row")})
    out = sharding.shard_rows(docs, shards=2)
    assert out.columns == [*docs.columns, "size", "shard", "slot"]
    assert out.where("key = 'key' and piece = 'piece' and place = 'place' and id = 'id' and row = 'row'").count() == 80
    assert sorted((r.shard, r.slot) for r in out.collect()) == [(s, i) for s, n in sorted(Counter(r.shard for r in out.collect()).items())
                                                                for i in range(n)]


def test_empty_tables(spark):
    none = docs_of(spark, [])
    assert neardup.near_duplicate_classes(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert sharding.shard_rows(none).count() == 0
    assert pii.find_personal_data(none).count() == 0
    assert contamination.find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
