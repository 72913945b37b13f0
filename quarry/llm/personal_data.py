"""Find personal data in texts by votes of weak labelers, with SQL functions only.

Patterns propose spans.  A form, a list and a context labeler vote on each of
them: yes, no or nothing.  Expectation-maximisation over the counts of all
vote patterns estimates how far each labeler can be trusted and how likely
each pattern is right; with these as soft labels, a naive Bayes classifier
over votes and features of a span is trained, which decides.  Spans of the
four certain kinds (email, ip, card, phone) always stay; the classifier
decides on the others.

The text is scanned inside the JVM.  Only the counts of the vote patterns, at
most a few thousand rows whatever the corpus, reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CERTAIN = ["email", "ip", "card", "phone"]

# Each pattern starts only where a run of its characters starts and never gives
# characters back, so a long run costs one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})"
    r"(?<=(?i:token|secret|password|api[_-]key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9+/_-]++",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A text without this has no match; it is cheaper to look for.
NEEDS = {"email": "@", "phone": "+", "ssn": "-"}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# What the labelers go by.  Form: how a careful writer puts it.
FORMS = {
    "email": r"^[A-Za-z0-9][^@]*[A-Za-z0-9]@.*\.[A-Za-z]{2,12}$",
    "ip": r"^(?:0|[1-9][0-9]*)(?:\.(?:0|[1-9][0-9]*)){3}$",
    "card": r"^(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{3,4})?)$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .-]?\(?[0-9]",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z])",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
# Lists: mail domains' endings, network blocks in use, card issuers' first digits, calling codes.
LISTS = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|ru|cn|jp)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0-8]|6)",
    "phone": r"^\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:[0-9a-f]{32,}|[A-Za-z0-9+/_-]{20,})$",
    "ssn": r"^[0-7]",
}
# Words before a span that speak for its kind, and words that speak against any.
CUES = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|host|server|address|client",
    "card": r"card|visa|credit|pay",
    "phone": r"phone|tel|call|mobile|fax",
    "secret": r"token|secret|password|key",
    "ssn": r"ssn|social|security",
}
AGAINST = r"version|isbn|order|invoice|example|build"
VOTES = ["form", "list", "context"]


def _sums_before(sizes: Column, block: int = 256) -> Column:
    """For each number of an array the sum of those before it.

    Appending to an array copies it, so the sums are made in blocks, and the
    time hardly grows faster than the array.
    """

    def running(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(block))
    inside = F.transform(starts, lambda first: running(F.slice(sizes, first, F.lit(block))))
    return _with(
        inside,
        lambda sums: F.flatten(
            F.transform(
                F.arrays_zip(sums.alias("sums"), F.slice(running(F.transform(sums, lambda s: F.element_at(s, -1))), 1, F.size(sums)).alias("base")),
                lambda part: F.transform(F.slice(part.sums, 1, F.size(part.sums) - 1), lambda s: s + part.base),
            )
        ),
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda known: use(known)), 1)


def _matches(text: Column, kind: str) -> Column:
    """``array<struct<start, end, value, before>>`` of a pattern's matches, left to right.

    ``before`` is what stands before the match, 40 characters at most and not
    beyond the match before it.
    """
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # what stands before each match gives its place
    gaps = F.split(text, pattern, -1)

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda x: F.length(x.gap) + F.coalesce(F.length(x.value), F.lit(0)))
        at = _with(sizes, _sums_before)
        return F.transform(
            F.filter(F.arrays_zip(parts.alias("part"), at.alias("at")), lambda x: x.part.value.isNotNull()),
            lambda x: F.struct(
                (x["at"] + F.length(x.part.gap)).alias("start"),
                (x["at"] + F.length(x.part.gap) + F.length(x.part.value)).alias("end"),
                x.part.value.alias("value"),
                F.right(x.part.gap, F.lit(40)).alias("before"),
            ),
        )

    may = text.contains(NEEDS[kind]) if kind in NEEDS else F.lit(True)
    return F.when(may & text.rlike(pattern), _with(F.arrays_zip(gaps.alias("gap"), found.alias("value")), placed)).otherwise(
        F.array().cast("array<struct<start: int, end: int, value: string, before: string>>")
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.when(i % 2 == 1, digits.substr(i, F.lit(1)).cast("int")).otherwise(
            F.get(F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), digits.substr(i, F.lit(1)).cast("int"))
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


# What a match must also be.
CHECKS = {
    "ip": lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def proposed_spans(text: Column) -> Column:
    """All spans that the patterns propose in a text, by start and then by kind.

    An array of ``start`` and ``end`` (code points from 0, end exclusive),
    ``kind_no``, ``kind``, the votes ``form``, ``list`` and ``context`` (1, -1 or
    0) and the features ``size`` and ``after``.  Empty for null and empty texts.
    """
    text = F.coalesce(text, F.lit(""))
    kinds = []
    for number, kind in enumerate(PATTERNS):
        found = _matches(text, kind)
        if kind in CHECKS:
            found = _valid(found, kind)
        kinds.append(_described(found, number, kind))
    return F.array_sort(F.flatten(F.array(*kinds)))


def _valid(found: Column, kind: str) -> Column:
    return F.filter(found, lambda m: CHECKS[kind](m.value))


def _described(found: Column, number: int, kind: str) -> Column:
    """Matches of one kind with the labelers' votes and the features."""

    def describe(m: Column) -> Column:
        before = F.lower(m.before)
        return F.struct(
            m.start.alias("start"),
            F.lit(number).alias("kind_no"),
            m.end.alias("end"),
            F.lit(kind).alias("kind"),
            F.when(m.value.rlike(FORMS[kind]), 1).otherwise(-1).alias("form"),
            F.when(m.value.rlike(LISTS[kind]), 1).otherwise(-1).alias("list"),
            F.when(before.rlike(CUES[kind]), 1).when(before.rlike(AGAINST), -1).otherwise(0).alias("context"),
            F.least(F.floor(F.length(m.value) / 8), F.lit(7)).cast("int").alias("size"),
            F.when(before.rlike(r"[\"'(<]$"), 2).when(before.rlike(r"\s$"), 1).otherwise(0).alias("after"),
        )

    return F.transform(found, describe)


@dataclass
class SpanModel:
    """Trust in each labeler, and the classifier's weight for each value of each feature."""

    trust: dict[str, float]
    weights: dict[tuple[str, object], float]

    FEATURES = ["kind", *VOTES, "size", "after"]

    def score(self, span: Column) -> Column:
        """Log-odds that a proposed span is personal data."""
        terms = []
        for feature in self.FEATURES:
            known = [(v, w) for (f, v), w in self.weights.items() if f == feature]
            terms.append(reduce(lambda c, vw: F.when(span[feature] == vw[0], vw[1]).otherwise(c), known, F.lit(0.0)))
        return reduce(Column.__add__, terms)


def train_span_model(spans: DataFrame, spans_col: str = "spans", rounds: int = 25) -> SpanModel:
    """Estimate the labelers and train the classifier on all proposed spans.

    Without any spans the model gives every span the score 0.
    """
    features = SpanModel.FEATURES
    counts = (
        spans.select(F.explode(spans_col).alias("s"))
        .groupBy(*[F.col("s")[f].alias(f) for f in features])
        .agg(F.count("*").alias("n"))
        .collect()  # at most kinds x votes x sizes x 3 rows
    )
    trust, prior = dict.fromkeys(VOTES, 0.8), dict.fromkeys(PATTERNS, 0.5)
    sure: list[float] = []
    for _ in range(rounds):
        sure = []
        for row in counts:  # how likely each pattern of votes is right
            odds = prior[row.kind] / (1 - prior[row.kind])
            for v in VOTES:
                odds *= (trust[v] / (1 - trust[v])) ** row[v]
            sure.append(odds / (1 + odds))
        for v in VOTES:  # how often each labeler agrees with that
            cast = sum(r.n for r in counts if r[v])
            right = sum(r.n * (p if r[v] > 0 else 1 - p) for r, p in zip(counts, sure) if r[v])
            trust[v] = (right + 8) / (cast + 10)
        for kind in prior:
            seen = [(r.n, p) for r, p in zip(counts, sure) if r.kind == kind]
            prior[kind] = (sum(n * p for n, p in seen) + 1) / (sum(n for n, _ in seen) + 2)
    yes, no = defaultdict(float), defaultdict(float)
    for row, p in zip(counts, sure):
        for f in features:
            yes[f, row[f]] += row.n * p
            no[f, row[f]] += row.n * (1 - p)
    all_yes, all_no = (sum(v for (f, _), v in c.items() if f == "kind") + 2 for c in (yes, no))
    weights = {k: log((yes[k] + 1) / all_yes) - log((no[k] + 1) / all_no) for k in yes}
    for (f, value) in list(weights):
        if f == "kind":  # each span has one kind, so the prior can stand here
            weights[f, value] += log(all_yes / all_no)
    return SpanModel(trust, weights)


def accepted_spans(spans: Column, model: SpanModel) -> Column:
    """Of proposed spans, those of a certain kind and those that the classifier takes."""
    return F.filter(spans, lambda s: s.kind.isin(CERTAIN) | (model.score(s) > 0))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Of spans that overlap, the first is named and all are taken out.  Null
    texts stay null.
    """
    # what is kept lies between the furthest end so far and the next start
    parts = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done.at, s.end).alias("at"),
            F.when(s.start < done.at, done.out)
            .otherwise(F.concat(done.out, F.array(text.substr(done.at + 1, s.start - done.at), F.concat(F.lit("<"), s.kind, F.lit(">")))))
            .alias("out"),
        ),
        lambda done: F.concat(F.array_join(done.out, ""), text.substr(done.at + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, parts).otherwise(text)
