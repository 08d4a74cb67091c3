r"""Personal data in texts: patterns, backed by labelers whose reliability is learned.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Looser ones propose further spans, such as ``name (at) host (dot) org`` or a phone
number without a country code.  Three labelers vote on every span: its pattern, a
gazetteer (top-level domains, card issuers, reserved networks) and the words around
it.  Expectation-maximisation estimates from their agreements how far each can be
trusted and how likely each span is personal; a logistic classifier over features of
the span is trained on those probabilities and decides on the proposed spans.

All work on texts is done by Spark's own functions.  Learning sees only how often each
combination of votes and features occurs, a table whose size has a fixed bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lfsurvey.sinks import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the plain patterns: the same matches, in time linear in the text.
LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9+.-]|[0-9+]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[\x20.-][0-9])",
}
# A text without this can't match: (kind, strict) to a substring.
NEEDS = {("email", True): "@", ("phone", True): "+", ("email", False): "at"}

# Gazetteer and context words.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "example", "de", "fr", "es", "it", "uk", "eu", "ec", "mx")
RESERVED = r"^(?:0|10|127|169\.254|192\.168|255)\."
NEAR = {"email": "mail|contact|write|reach", "ip": "ip|host|server|login|address", "card": "card|visa|credit|pay",
        "phone": "call|phone|tel|fax|mobile|contact"}
ELSEWHERE = "version|order|invoice|isbn|total|serial|release"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _totals_before(numbers: Column) -> Column:
    """For each number the sum of those before it.

    Each step of a running sum copies the array so far.  Blocks as long as there are
    blocks keep those copies short.
    """
    def running(part: Column, first: Column) -> Column:
        return F.aggregate(part, F.array(first), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))

    def by_block(width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / width).cast("int")),
                             lambda i: F.slice(numbers, i * width + 1, width))
        return _bind(blocks, lambda parts: F.flatten(F.zip_with(
            parts, F.slice(running(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda s, n: s + n)), F.lit(0)), 1, F.size(parts)),
            lambda part, first: F.slice(running(part, first), 1, F.size(part)))))

    return _bind(F.ceil(F.sqrt(F.size(numbers) + 1)).cast("int"), by_block)


def _matches(text: Column, kind: str, strict: bool) -> Column:
    """Matches of a pattern in order: kind, start and end (code points), value, and the text around."""
    pattern = (STRICT if strict else LOOSE)[kind]

    def spans(m: Column) -> Column:
        hits, gaps = m["hits"], m["gaps"]
        # gap, match, gap, match, ..., gap; a match has 4 characters or more, so 16 pieces on each side hold 30
        pieces = F.concat(F.flatten(F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.array(gap, hit))),
                          F.slice(gaps, F.size(hits) + 1, 1))
        lengths = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        return _bind(F.struct(hits.alias("hits"), gaps.alias("gaps"), _bind(lengths, _totals_before).alias("before"),
                              F.transform(pieces, lambda p: F.substring(p, 1, 30)).alias("heads"),
                              F.transform(pieces, lambda p: F.right(p, F.lit(30))).alias("tails")),
                     lambda w: F.transform(w["hits"], lambda hit, i: _span(w, hit, i)))

    def _span(w: Column, hit: Column, i: Column) -> Column:
        start = F.get(w["before"], i) + F.length(F.get(w["gaps"], i))
        first = F.greatest(2 * i - 14, F.lit(1))
        left = F.array_join(F.slice(w["tails"], first, 2 * i + 2 - first), "")
        right = F.array_join(F.slice(w["heads"], 2 * i + 3, 16), "")
        return F.struct(F.lit(KINDS.index(kind)).alias("rank"), start.alias("start"), (start + F.length(hit)).alias("end"),
                        hit.alias("value"), F.lit(strict).alias("strict"),
                        F.lower(F.concat_ws(" ", F.right(left, F.lit(30)), F.substring(right, 1, 30))).alias("around"))

    found = _bind(F.regexp_extract_all(text, F.lit(pattern), 0), lambda hits: F.when(F.size(hits) > 0, _bind(
        F.struct(hits.alias("hits"), F.split(text, pattern, -1).alias("gaps")), spans)))
    empty = F.array().cast("array<struct<rank:int,start:int,end:int,value:string,strict:boolean,around:string>>")
    need = NEEDS.get((kind, strict))
    return F.coalesce(F.when(text.contains(need) if need else F.length(text) >= 7, found), empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number pass its checksum."""
    digits = F.reverse(_digits(value))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _valid_matches(text: Column, kind: str) -> Column:
    """Matches of a strict pattern that also have valid numbers."""
    return F.filter(_matches(text, kind, True), lambda span: _valid(span, kind))


def _valid(span: Column, kind: str) -> Column:
    n = F.length(_digits(span["value"]))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(span["value"])).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _is(span: Column, kind: str) -> Column:
    return span["rank"] == KINDS.index(kind)


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a span: 1 for personal, -1 for not, 0 for no opinion."""
    value, around = span["value"], span["around"]
    domain = F.lower(F.regexp_extract(value, r"([A-Za-z]+)[)\]]?$", 1)).isin(*DOMAINS)
    listed = F.when(_is(span, "email"), domain).when(_is(span, "ip"), ~value.rlike(RESERVED)) \
        .when(_is(span, "card"), value.rlike("^[3-6]"))
    near = reduce(lambda out, k: out.when(_is(span, k), around.rlike(rf"\b(?:{NEAR[k]})")), KINDS[1:],
                  F.when(_is(span, KINDS[0]), around.rlike(rf"\b(?:{NEAR[KINDS[0]]})")))
    return {"pattern": F.when(span["strict"], 1).otherwise(0),
            "gazetteer": F.when(listed, 1).when(~listed, -1).otherwise(0),
            "context": F.when(near, 1).when(around.rlike(rf"\b(?:{ELSEWHERE})"), -1).otherwise(0)}


def features(span: Column) -> dict[str, Column]:
    """Yes-or-no properties of a span that the classifier weighs."""
    value = span["value"]
    return {"letters": value.rlike("[A-Za-z]"), "separated": value.rlike("[0-9][ .()-]+[0-9]"),
            "long": F.length(value) > 16, "listed": votes(span)["gazetteer"] == 1,
            "near": votes(span)["context"] == 1, "elsewhere": votes(span)["context"] == -1}


def estimate(patterns: Sequence[tuple[tuple[int, ...], float]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is personal, by expectation-maximisation.

    ``patterns`` are combinations of votes with their counts.  Labelers are taken
    to err independently; the first guess is the mean vote.
    """
    belief = {v: min(max(0.5 + 0.4 * sum(v) / max(len(v), 1), 0.1), 0.9) for v, _ in patterns}
    for _ in range(rounds):
        weight = {y: 1 + sum(n * (belief[v] if y else 1 - belief[v]) for v, n in patterns) for y in (0, 1)}
        said = {}
        for v, n in patterns:
            for labeler, vote in enumerate(v):
                for y in (0, 1):
                    key = labeler, vote, y
                    said[key] = said.get(key, 0.0) + n * (belief[v] if y else 1 - belief[v])
        for v in belief:
            odds = math.log(weight[1] / weight[0])
            for labeler, vote in enumerate(v):
                chance = [(said[labeler, vote, y] + (2 if vote == 2 * y - 1 else 1)) / (weight[y] + 4) for y in (0, 1)]
                odds += math.log(chance[1] / chance[0])
            belief[v] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return belief


def fit_classifier(rows: Sequence[tuple[tuple[int, ...], float, float]], steps: int = 300) -> list[float]:
    """Logistic weights, the bias first, for rows of (features, probability, count)."""
    size = 1 + max((len(x) for x, _, _ in rows), default=0)
    weights, total = [0.0] * size, sum(n for _, _, n in rows) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for x, belief, n in rows:
            margin = weights[0] + sum(w for w, on in zip(weights[1:], x) if on)
            miss = (1 / (1 + math.exp(-max(min(margin, 30), -30))) - belief) * n / total
            for i, on in enumerate((1, *x)):
                slope[i] += miss * on
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: spans (``kind``, ``start``, ``end``) of personal data.

    ``base`` holds the valid matches of the strict patterns, by kind and start;
    ``added`` the proposed spans that the classifier gives at least ``threshold``.
    Positions count code points, the end is exclusive.  A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_valid_matches(text, k) for k in KINDS])
    loose = F.concat(*[_matches(text, k, False) for k in LOOSE])
    found = cut_lineage(docs.select("doc_id", base.alias("base"), loose.alias("loose")))

    span = F.col("span")
    ballots, traits = votes(span), features(span)
    counts = found.select(F.explode(F.concat("base", "loose")).alias("span")) \
        .select(*[c.alias(n) for n, c in ballots.items()], *[F.coalesce(c, F.lit(False)).cast("int").alias(f"has_{n}") for n, c in traits.items()]) \
        .groupBy(*ballots, *[f"has_{n}" for n in traits]).count().collect()
    n_votes = len(ballots)
    rows = [(tuple(r)[:n_votes], tuple(r)[n_votes:-1], tuple(r)[-1]) for r in counts]
    tally: dict = {}
    for v, _, n in rows:
        tally[v] = tally.get(v, 0) + n
    belief = estimate(sorted(tally.items()))
    weights = fit_classifier([(x, belief[v], n) for v, x, n in rows]) if rows else [0.0] * (1 + len(traits))

    def accepted(s: Column) -> Column:
        margin = sum((F.when(c, w).otherwise(0.0) for c, w in zip(features(s).values(), weights[1:])), F.lit(weights[0]))
        apart = ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return apart & (margin >= math.log(threshold / (1 - threshold)))

    named = lambda spans: F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", named("base").alias("base"), named(F.filter("loose", accepted)).alias("added"))
