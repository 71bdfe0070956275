"""Personal data in texts: strict patterns, and a classifier that learns from
several weak labelers which other spans are personal data too.

Loose patterns propose spans: near misses of the strict patterns, and other ways to
write the same things.  For each span, labelers vote yes, no or nothing: the strict
pattern, gazetteers of number ranges, groupings and name endings, the words before
the span, and how it is set off from the text.  Expectation-maximisation over the
counted vote patterns estimates how reliable every labeler is and how likely each
pattern is personal data; those likelihoods train the final classifier over the
votes and the make-up of the span.  Spans that the strict patterns find always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.hashing import pieces
from hirelake.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: Other ways to write personal data: name (at) host (dot) com, IPv6 addresses, phone numbers without + or next to other numbers.
_SPELT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++", re.ASCII)
_LONG_IP = re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
_NATIONAL = re.compile(r"(?<![0-9A-Za-z+.-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ /.-]{1,2}[0-9]{2,5}){1,5}+(?![/.-]?[0-9A-Za-z])")
_DATE = re.compile(r"(?:19|20)[0-9]{2}[ /.-][0-9]{2}[ /.-][0-9]{2}|[0-9]{2}[ /.-][0-9]{2}[ /.-](?:19|20)[0-9]{2}")

#: Last parts of common mail domains.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "io", "co", "me", "ai", "app", "dev", "at", "au", "be", "br", "ca", "ch", "cn", "cz",
                  "de", "dk", "es", "eu", "fi", "fr", "gr", "hu", "ie", "il", "in", "it", "jp", "kr", "ma", "mx", "nl", "no", "nz", "pl", "pt", "ro", "ru", "se", "tr", "uk", "us", "za")
#: First digits of the numbers that large card issuers give out.
ISSUERS = ("34", "37", "36", "38", "4", "51", "52", "53", "54", "55", "2221", "23", "24", "25", "26", "270", "271", "2720", "6011", "62", "64", "65", "35")
#: Words that announce each kind of personal data, and words that announce other numbers.
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "write", "courriel", "correo", "kontakt", "reply"),
    "ip": ("ip", "host", "address", "server", "client", "login", "adresse", "gateway"),
    "card": ("card", "credit", "debit", "visa", "mastercard", "amex", "payment", "carte", "tarjeta", "karte", "kreditkarte"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "whatsapp", "appelez", "telefon", "handy"),
}
OTHER_NUMBERS = ("version", "section", "chapter", "page", "pages", "isbn", "issn", "token", "id", "no", "license", "licence", "order", "invoice", "serial", "part", "ticket", "date", "ref")
#: How often each labeler (pattern, gazetteer, context, boundary) is taken to be right before any votes are seen.
TRUST = (0.95, 0.8, 0.97, 0.6)


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at) if at > free else None
        if domain:
            k = at
            while k > free and text[k - 1] in _LOCAL:
                k -= 1
            if k < at:
                found.append((k, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def proposals(text: str) -> Iterator[tuple[str, Span, bool | None]]:
    """Loose matches of every kind: kind, span, and whether the strict pattern accepts
    it (None: written in another way, outside all those matches)."""
    found = list(_near_patterns(text))
    yield from found
    spelt, numbers = "at)" in text or "at]" in text, _DIGIT.search(text) is not None
    if not spelt and not numbers:
        return
    rest, free = [], 0
    for start, end in sorted(span for _, span, _ in found):
        rest += [text[free:start], "\0" * (end - max(start, free))]
        free = max(free, end)
    left = "".join(rest) + text[free:]
    if spelt:
        yield from (("email", m.span(), None) for m in _SPELT_EMAIL.finditer(left))
    if numbers:
        yield from (("ip", m.span(), None) for m in _LONG_IP.finditer(left))
        yield from (("phone", m.span(), None) for m in _NATIONAL.finditer(left) if 8 <= sum(c.isdigit() for c in m[0]) <= 12)


def _near_patterns(text: str) -> Iterator[tuple[str, Span, bool]]:
    """What the strict patterns match before their checks."""
    for span in emails(text):
        yield "email", span, True
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        yield "ip", m.span(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19:
                yield "card", m.span(), luhn(digits)
    for m in _PHONE.finditer(text):
        digits = sum(c.isdigit() for c in m[0])
        if 7 <= digits <= 18:
            yield "phone", m.span(), 10 <= digits <= 15


def votes(text: str, kind: str, span: Span, strict: bool | None) -> tuple[int, ...]:
    """Of the pattern, gazetteer, context and boundary labelers: 1 yes, 0 no, 2 nothing."""
    start, end = span
    found = text[start:end]
    if kind == "email":
        known = 1 if re.split(r"[^a-z0-9-]+", found.lower())[-1] in DOMAIN_ENDINGS else 2
    elif kind == "ip" and ":" in found:
        known = 1 if found[0] in "2fF" else 0
    elif kind == "ip":
        first = found.partition(".")[0]
        known = 0 if first.startswith("0") or len(first) > 3 or int(first) >= 224 else 1
    elif kind == "card":
        known = 1 if re.sub("[ -]", "", found[:8]).startswith(ISSUERS) else 0
    elif strict is None:
        known = 0 if _DATE.fullmatch(found) else 1 if found[0] in "(+" else 2
    else:
        known = 1 if found[1] != "0" else 0
    before = re.findall(r"[a-z-]+", text[max(0, start - 30):start].lower())[-3:]
    context = 1 if any(w in CUES[kind] for w in before) else 0 if any(w in OTHER_NUMBERS for w in before) else 2
    around = text[start - 1:start] + text[end:end + 1]
    boundary = 0 if any(c.isalnum() for c in around) else 1
    return 2 if strict is None else int(strict), known, context, boundary


def features(text: str, span: Span) -> tuple[int, int]:
    """The make-up of a span: its digits (up to 19), and whether they are in one run,
    in groups of equal size but for the last, or otherwise."""
    groups = [len(g) for g in re.findall("[0-9]+", text[span[0]:span[1]])]
    return min(19, sum(groups)), 0 if len(groups) < 2 else 1 if len(set(groups[:-1])) == 1 else 2


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data: two classes
    in which labelers vote independently, and abstaining says nothing.

    It starts from TRUST, which counts as much as the votes of all spans throughout:
    labelers that hardly ever vote, or always alike, keep their meaning."""
    trust, belief = np.array(TRUST), counts.sum()
    right = np.stack([trust, trust])
    for _ in range(rounds):
        odds = np.full(len(patterns), -0.5)
        for k in range(patterns.shape[1]):
            yes, no = right[:, k]
            odds += np.array([np.log((1 - yes) / no), np.log(yes / (1 - no)), 0.0])[patterns[:, k]]
        likely = 1 / (1 + np.exp(-odds))
        for side, weight in enumerate((counts * likely, counts * (1 - likely))):
            agree = np.array([weight[patterns[:, k] == 1 - side].sum() for k in range(len(trust))])
            voted = np.array([weight[patterns[:, k] != 2].sum() for k in range(len(trust))])
            right[side] = (agree + belief * trust) / (voted + belief)
    return likely


def train(patterns: np.ndarray, makeup: np.ndarray, counts: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Logistic regression over votes and make-up with the estimated likelihoods as soft
    labels: the probability for each row."""
    columns = [patterns[:, k] == v for k in range(patterns.shape[1]) for v in (0, 1)]
    columns += [makeup[:, 0] == n for n in range(20)] + [makeup[:, 1] == g for g in range(3)]
    x = np.stack([np.ones(len(counts)), *columns], axis=1).astype(float)
    # Frequent combinations must not drown the rare ones that are to be decided.
    weight, w = np.sqrt(counts), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (likely - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-3))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


SPANS = "array<struct<start: int, kind: int, end: int, strict: boolean, votes: int, features: int>>"


def find_personal_data(documents: DataFrame, accept: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end, strict) by start, then kind, in code points.

    Strict spans are always there; another span is added if the classifier gives
    it at least ``accept``.  Null texts are empty.  One row per input row.
    """
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32()), ("features", pa.int32())])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                found = []
                for text in rows["text"].to_pylist():
                    spans = []
                    for name, span, strict in proposals(text or ""):
                        a, b, c, d = votes(text, name, span, strict)
                        digits, grouping = features(text, span)
                        spans.append({"start": span[0], "kind": KINDS.index(name), "end": span[1], "strict": bool(strict),
                                      "votes": ((a * 3 + b) * 3 + c) * 3 + d, "features": digits * 3 + grouping})
                    found.append(sorted(spans, key=lambda s: (s["start"], s["kind"])))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    proposed = staged(documents.select("doc_id", "text").mapInArrow(propose, f"doc_id long, spans {SPANS}"), "proposals")
    # At most 4 kinds x 54 vote patterns x 60 make-ups, however many documents there are.
    table = (proposed.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.features").agg(F.count(F.lit(1)).alias("n"))
             .orderBy("kind", "votes", "features").collect())
    accepted = []
    for k in range(len(KINDS)):
        rows = np.array([(r["votes"], r["features"], r["n"]) for r in table if r["kind"] == k], np.int64).reshape(-1, 3)
        if len(rows):
            code, seen, n = rows.T
            patterns = np.stack([code // 27, code // 9 % 3, code // 3 % 3, code % 3], axis=1)
            chances = train(patterns, np.stack([seen // 3, seen % 3], axis=1), n, estimate(patterns, n))
            accepted += [(k * 81 + int(c)) * 60 + int(f) for c, f, p in zip(code, seen, chances, strict=True) if p >= accept and c // 27 != 1]
    good = F.array(*[F.lit(x) for x in accepted]).cast("array<int>")
    decided = lambda s: (s["kind"] * 81 + s["votes"]) * 60 + s["features"]
    return proposed.select("doc_id", F.filter(F.coalesce("spans", F.array().cast(SPANS)), lambda s: s["strict"] | F.array_contains(good, decided(s))).alias("spans"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts and a digest of the strict spans, and all spans as kind:start:end."""
    names = F.array(*[F.lit(k) for k in KINDS])
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(shown(strict), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
