"""Periodic runs of small texts made up here, against plain definitions."""

import hashlib
import random
import re

import pytest

from lfsurvey.llm import queries, runs


def plain_lyndon(x):
    return [max(j - i for j in range(i + 1, len(x) + 1) if all(x[i:j] < x[k:j] for k in range(i + 1, j)))
            for i in range(len(x))]


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(least, 2 * period):
                found.setdefault((start, stop + period - start), period)  # the smallest comes first
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def without(words, found):
    gone = {i for s, n, p in found for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lyndon_lengths_match_their_definition():
    rng = random.Random(5)
    for _ in range(800):
        x = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(14))]
        assert runs.lyndon_lengths(x) == plain_lyndon(x)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    out = [None, "", " \t\n", "one", "a " * 12, "a " * 11, "\x0b".join("ab" * 20), "x y " * 9, "é ü  ö\n" * 8 + "é ü"]
    for _ in range(150):
        piece = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))]
        out.append(rng.choice([" ", "\n", " \r\n "]).join(
            [rng.choice("abc") for _ in range(rng.randrange(20))] + piece * rng.randrange(6) + piece[:rng.randrange(9)]
            + [rng.choice("ab") for _ in range(rng.randrange(20))] + piece * rng.randrange(3)))
    bits = [i.bit_count() % 2 for i in range(4096)]  # without overlaps, and equal under hashes modulo powers of two
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return out + [" ".join(map(str, bits)), " ".join(fibonacci[-1]), "w " * 30_000]


def test_all_runs_are_found_and_collapsed(spark, texts):
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    out = runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(out) == len(texts)
    for r in out:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[r.doc_id] or "") if w]
        expected = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        assert [tuple(x) for x in r.runs] == expected, words[:60]
        assert r.words == len(words) and r.collapsed == without(words, expected)


def test_digests_name_the_longest_run(spark):
    text = "p q " * 8 + "x " * 16 + "end"
    r = queries.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (r[0].n_runs, r[0].start, r[0].length, r[0].period, r[0].exponent_milli) == (2, 0, 16, 2, 8000)
    assert (r[1].n_runs, r[1].start, r[1].length, r[1].period) == (0, None, None, None)
    assert r[1].runs_sha256 == r[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_texts_give_no_rows(spark):
    assert runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
