"""Personal data in text, by weak supervision.

Patterns propose spans.  Three labelers vote on each: the pattern's own check
(digits, check sum), a gazetteer (known endings, issuers, country codes) and
the words around it.  Expectation maximisation over the counted vote patterns
estimates how reliable each labeler is, and its beliefs train the classifier
that decides about spans no check vouches for.  Spans that pass their check are
always kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.session import prepare, shared_dir

KINDS = ("email", "ip", "card", "phone")
#: Belief from which a span without a passed check is added.
ADDED_FROM = 0.9
ROUNDS = 50
LABELERS = ("check", "gazetteer", "context")
#: Characters on either side in which the context labeler looks for words.
CONTEXT = 40

# Runs are possessive and begin where a run or the last match ends: each text is
# read once, however long a run is.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Forms that the patterns above don't know; only votes can confirm them.
LOOSE_PATTERNS = {
    "email": r"\b[A-Za-z0-9._%+-]++ ?(?:\[at\]|\(at\)) ?[A-Za-z0-9-]++(?: ?(?:\[dot\]|\(dot\)|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?=[0-9(])(?<![+0-9) .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

#: What a match holds in any case, by kind and whether the pattern is loose: found much faster than the pattern.
MARKS = {("email", False): ["@"], ("phone", False): ["+"], ("email", True): ["[at]", "(at)"]}

EMAIL_ENDINGS = "at au be biz br ca ch cn co com cz de dk edu es eu fi fr gov ie in info int io it jp kr me mil mx net nl no nz org pl pt ru se tv uk us za"
#: First digits of payment card numbers in use, of phone country codes, and of addresses that no host on the internet has.
CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[0-9]|6)"
COUNTRY_CODES = r"^\+(?:1|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]|[2-9][0-9]{2})"
UNROUTABLE = r"^0*(?:0|127|22[4-9]|2[3-5][0-9])\."

CUES = {
    "email": "contact e-?mail mailto write reach adresse correo courriel",
    "ip": "ip address host server client login logged from",
    "card": "card credit debit visa mastercard amex payment pay tarjeta carte karte",
    "phone": "phone tel telephone call mobile cell fax whatsapp telefon tel[eé]fono t[eé]l[eé]phone",
}
COUNTER_CUES = {
    "email": "example placeholder",
    "ip": "version release v build section chapter",
    "card": "isbn order invoice tracking serial ticket hash id",
    "phone": "isbn order invoice version ratio score",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i, 1)) - 48
        twice = digit * 2
        return F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _small_number(part: Column) -> Column:
    number = F.ltrim(part, F.lit("0"))
    return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)


def _words(words: str) -> str:
    return rf"(?i)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


@dataclass(frozen=True)
class Rules:
    """A kind's own check and its gazetteer, on the matched text."""

    check: Callable[[Column], Column]
    gazetteer: Callable[[Column], Column]


RULES = {
    "email": Rules(lambda m: F.lit(True), lambda m: F.lower(F.regexp_extract(m, r"([A-Za-z0-9-]+)$", 1)).isin(EMAIL_ENDINGS.split())),
    "ip": Rules(lambda m: F.forall(F.split(m, r"\."), _small_number), lambda m: ~m.rlike(UNROUTABLE)),
    "card": Rules(lambda m: F.when(F.length(_digits(m)).between(13, 19), _passes_luhn(_digits(m))).otherwise(False),
                  lambda m: _digits(m).rlike(CARD_ISSUERS)),
    "phone": Rules(lambda m: F.length(_digits(m)).between(9, 15), lambda m: m.rlike(COUNTRY_CODES)),
}


def _by_kind(values: dict[str, Column]) -> Column:
    first, *rest = values
    chosen = F.when(F.col("kind") == first, values[first])
    for kind in rest:
        chosen = chosen.when(F.col("kind") == kind, values[kind])
    return chosen


def propose_spans(docs: DataFrame) -> DataFrame:
    """All matches of the patterns in `docs` (doc_id, version, text), with their place and the votes on them.

    Returns doc_id, version, kind, loose (found by a loose pattern), start and end
    (code points, end exclusive), digits, and a vote of each labeler: 1 for
    personal data, -1 against, 0 for neither.
    """
    def parts(kind: str, loose: bool, pattern: str) -> Column:
        """Every match with the text before it; at last, the text after the last match with a null match."""
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        pairs = F.arrays_zip(matches.alias("match"), F.split("text", pattern).alias("gap"))
        part = F.transform(pairs, lambda p: F.struct(
            F.lit(kind).alias("kind"), F.lit(loose).alias("loose"), p["match"].alias("match"), F.length(p["gap"]).alias("gap"),
            F.left(p["gap"], F.lit(CONTEXT)).alias("head"), F.right(p["gap"], F.lit(CONTEXT)).alias("tail")))
        marks = [F.col("text").contains(m) for m in MARKS.get((kind, loose), [])]
        marked = reduce(Column.__or__, marks) if marks else F.lit(True)
        return F.when(marked & F.col("text").rlike(pattern), part)

    patterns = [(k, False, p) for k, p in PATTERNS.items()] + [(k, True, p) for k, p in LOOSE_PATTERNS.items()]
    found = docs.select("doc_id", "version", F.array(*[parts(*p) for p in patterns]).alias("parts"))
    # An outer explode, for Spark would check the array of the other one for size, and so match every pattern twice.
    rows = found.select("doc_id", "version", F.explode_outer("parts").alias("parts")).select(
        "doc_id", "version", F.posexplode("parts").alias("i", "part"))
    # Rows alike in id and text have the same spans: count them once.
    rows = rows.select("doc_id", "version", "i", "part.*").dropDuplicates(["doc_id", "version", "kind", "loose", "i"])
    order = Window.partitionBy("doc_id", "version", "kind", "loose").orderBy("i")
    size = F.coalesce(F.length("match"), F.lit(0))
    placed = rows.withColumn("end", F.sum(F.col("gap") + size).over(order)).withColumn("after", F.lead("head").over(order)).where(
        F.col("match").isNotNull())
    near = F.concat_ws(" ", "tail", "after")
    match = F.col("match")
    check = F.when(F.col("loose"), 0).when(_by_kind({k: RULES[k].check(match) for k in KINDS}), 1).otherwise(-1)
    gazetteer = F.when(F.col("loose") & (F.col("kind") == "phone"), 0).when(
        _by_kind({k: RULES[k].gazetteer(match) for k in KINDS}), 1).otherwise(-1)
    context = F.when(_by_kind({k: near.rlike(_words(CUES[k])) for k in KINDS}), 1).when(
        _by_kind({k: near.rlike(_words(COUNTER_CUES[k])) for k in KINDS}), -1).otherwise(0)
    return placed.select("doc_id", "version", "kind", "loose", (F.col("end") - F.length("match")).alias("start"), "end",
                         F.least(F.length(_digits(match)), F.lit(20)).alias("digits"),
                         check.alias("check"), gazetteer.alias("gazetteer"), context.alias("context"))


def labeler_beliefs(counts: list[tuple[str, tuple[int, ...], int]], rounds: int = ROUNDS) -> list[float]:
    """Belief that each vote pattern (kind, votes, number of spans) marks personal data.

    Expectation maximisation: labelers err independently, each at its own rate,
    and every kind has its own share of personal data.  They start out as right
    in four votes of five.
    """
    n = len(counts[0][1]) if counts else 0
    likely = [{True: {1: 0.8, 0: 0.5, -1: 0.2}, False: {1: 0.2, 0: 0.5, -1: 0.8}} for _ in range(n)]
    share = {kind: 0.5 for kind, _, _ in counts}
    beliefs = [0.5] * len(counts)
    for _ in range(rounds):
        for i, (kind, votes, _) in enumerate(counts):
            yes, no = ((p * math.prod(likely[j][side][v] for j, v in enumerate(votes)))
                       for side, p in ((True, share[kind]), (False, 1 - share[kind])))
            beliefs[i] = yes / (yes + no)
        for kind in share:
            own = [(b, c[2]) for b, c in zip(beliefs, counts) if c[0] == kind]
            share[kind] = (1 + sum(b * m for b, m in own)) / (2 + sum(m for _, m in own))
        for j in range(n):
            for side in (True, False):
                mass = {v: 1.0 for v in (1, 0, -1)}
                for b, (_, votes, m) in zip(beliefs, counts):
                    mass[votes[j]] += m * (b if side else 1 - b)
                total = sum(mass.values())
                likely[j][side] = {v: x / total for v, x in mass.items()}
    return beliefs


def train_span_classifier(cells: list[tuple[list[str], float, int]], rounds: int = 300, rate: float = 0.5) -> dict[str, float]:
    """Weights of a logistic classifier for cells of spans: their features, belief and number."""
    weights: dict[str, float] = {}
    total = sum(n for _, _, n in cells) or 1
    for _ in range(rounds):
        slopes: dict[str, float] = {}
        for features, belief, n in cells:
            error = (belief - _probability(weights, features)) * n / total
            for f in features:
                slopes[f] = slopes.get(f, 0.0) + error
        for f, slope in slopes.items():
            weights[f] = weights.get(f, 0.0) * (1 - 1e-4) + rate * slope * len(slopes)
    return weights


def _probability(weights: dict[str, float], features: list[str]) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in features)))))


_CELL = ["kind", "loose", "digits", *LABELERS]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the texts of `docs` (doc_id, text): one row per row, with the column `found`.

    found is an array of kind, start, end (code points, end exclusive) and
    checked (passed its pattern's check), by kind as in KINDS, then start; empty
    for null texts.  Spans without a passed check are added where the classifier
    is sure and no checked span overlaps.
    """
    spark = docs.sparkSession
    shared_dir(prepare(spark))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    spans = propose_spans(rows).checkpoint()
    # A cell is a kind of span as the labelers and the classifier see it: some thousands at most.
    cells = spans.groupBy(*_CELL).agg(F.count("*").alias("n")).orderBy(*_CELL).collect()
    beliefs = labeler_beliefs([(c.kind, tuple(c[v] for v in LABELERS), c.n) for c in cells])
    features = [[c.kind, f"{c.kind} digits {c.digits}", f"{c.kind} loose {c.loose}", *(f"{v} {c[v]}" for v in LABELERS)] for c in cells]
    weights = train_span_classifier([(f, b, c.n) for f, b, c in zip(features, beliefs, cells)])
    sure = [tuple(c)[:-1] for c, f in zip(cells, features) if c.check != 1 and _probability(weights, f) >= ADDED_FROM]
    added = spark.createDataFrame(sure, spans.select(*_CELL).schema).withColumn("added", F.lit(True))
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "start", "end", "kind",
                    (F.col("check") == 1).alias("checked"))
    kept = spans.join(F.broadcast(added), _CELL, "left").where((F.col("check") == 1) | F.col("added"))
    per_doc = kept.groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v")).agg(F.array_sort(F.collect_list(span)).alias("spans"))
    checked = F.filter("spans", lambda s: s["checked"])
    free = F.filter("spans", lambda s: s["checked"] | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = per_doc.withColumn("base", checked).select("d", "v", F.transform(free, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["checked"].alias("checked"))).alias("found"))
    joined = rows.drop("text").join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left")
    return joined.select("doc_id", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))
