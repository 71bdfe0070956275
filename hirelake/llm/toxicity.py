"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over character runs that tell the labels of a
bounded sample of examples apart.  An inverted index over the examples keeps
the largest weight of every term per block of examples; a search visits blocks
by their upper bound and stops when no block can reach the neighbours it has,
so the cosine neighbours are exact.  Each neighbour votes with its squared
cosine; the votes are the score and the neighbours its evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 128
_BLANKS = re.compile(r"\s+")


def normal(text: str | None) -> str:
    return _BLANKS.sub(" ", (text or "").lower())


def character_runs(text: str, lengths: tuple[int, ...] = (4, 5, 6)) -> set[str]:
    return {text[i:i + n] for n in lengths for i in range(len(text) - n + 1)}


class BlockMaxIndex:
    """Postings of unit vectors in blocks, with the largest weight per term and block."""

    def __init__(self, vectors: np.ndarray):
        """``vectors`` as the rows of a matrix."""
        self._fill([(np.arange(vectors.shape[1]), v) for v in vectors], vectors.shape[1])

    @classmethod
    def of_sparse(cls, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> BlockMaxIndex:
        """``vectors`` as (terms, weights) over ``terms`` terms."""
        index = cls.__new__(cls)
        index._fill(vectors, max(1, terms))
        return index

    def _fill(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> None:
        self.postings = np.zeros((max(1, -(-len(vectors) // BLOCK)), terms, BLOCK), np.float32)
        for row, (found, weights) in enumerate(vectors):
            self.postings[row // BLOCK, found, row % BLOCK] = weights
        self.highest = self.postings.max(axis=2)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above zero, best first, ties by position."""
        bounds = self.highest[:, terms] @ weights
        found, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] + 1e-6 < least or bounds[block] <= 0:
                break
            scores = weights @ self.postings[block, terms]
            some = np.flatnonzero(scores >= max(least - 1e-6, 1e-6))
            found, cosines = np.r_[found, some + block * BLOCK], np.r_[cosines, scores[some]]
            if len(found) > k:
                best = np.lexsort((found, -cosines.round(6)))[:k]
                found, cosines = found[best], cosines[best]
                least = cosines[-1]
        best = np.lexsort((found, -cosines.round(6)))
        return found[best], cosines[best]


class Vectorizer:
    """Texts to unit TF-IDF vectors over a chosen vocabulary."""

    def __init__(self, terms: list[str], rarity: np.ndarray):
        import ahocorasick

        self.rarity = rarity
        self.finder = ahocorasick.Automaton()
        for place, term in enumerate(terms):
            self.finder.add_word(term, place)
        if terms:
            self.finder.make_automaton()

    def counts(self, text: str | None) -> Counter:
        return Counter(place for _, place in self.finder.iter(normal(text))) if len(self.rarity) else Counter()

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts(text)
        terms = np.fromiter(sorted(counts), np.int64, len(counts))
        weights = np.log1p(np.array([counts[t] for t in terms.tolist()], float)) * self.rarity[terms]
        length = np.linalg.norm(weights)
        return terms, weights / length if length else weights


class Scorer:
    """Votes of the nearest examples, whose vectors are given as (terms, weights)."""

    def __init__(self, terms: list[str], rarity: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, neighbours: int):
        self.parts = terms, rarity, examples, labels, ids, neighbours
        self.neighbours, self.labels, self.ids = neighbours, labels, ids
        self.prior = float(labels.mean()) if len(labels) else 0.0

    @cached_property
    def vector(self):
        return Vectorizer(*self.parts[:2]).vector

    @cached_property
    def index(self) -> BlockMaxIndex:
        """Only made where texts are scored."""
        return BlockMaxIndex.of_sparse(self.parts[2], len(self.parts[0]))

    def score(self, text: str | None, own: int | None = None) -> tuple[float, list[int]]:
        """Share of the votes for the label, drawn towards the share among all
        examples when neighbours are far; and the neighbours' ids.  The example
        with the id ``own`` has no vote."""
        terms, weights = self.vector(text)
        if not len(terms):
            return self.prior * 0.5, []
        found, cosines = self.index.nearest(terms, weights, self.neighbours + 1)
        others = np.flatnonzero(self.ids[found] != own)[:self.neighbours] if own is not None else slice(self.neighbours)
        found, cosines = found[others], cosines[others]
        votes = cosines ** 2
        pull = 0.05
        return float((votes @ self.labels[found] + pull * self.prior) / (votes.sum() + pull)), self.ids[found].tolist()


def choose_terms(examples: DataFrame, terms: int) -> list[str]:
    """The character runs whose presence differs most between labels (chi-square)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, marked = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                runs = character_runs(normal(text))
                seen.update(runs)
                if label:
                    marked.update(runs)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(seen.values(), pa.int64()), pa.array([marked[x] for x in seen], pa.int64())],
                                             ["term", "n", "marked"])

    total, positive = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).head()
    expected = F.col("n") * positive / max(total, 1)
    spread = expected * (1 - F.col("n") / max(total, 1)) * (1 - positive / max(total, 1)) + 1e-9
    counted = (examples.mapInArrow(count, "term string, n long, marked long").groupBy("term")
               .agg(F.sum("n").alias("n"), F.sum("marked").alias("marked")).filter((F.col("n") >= 5) & (F.col("n") < total))
               .withColumn("difference", F.pow(F.col("marked") - expected, 2) / spread))
    # Above 10.8 a difference arises by chance once in a thousand terms.
    return [r["term"] for r in counted.filter("difference > 10.8").orderBy(F.desc("difference"), "term").limit(terms).select("term").collect()]


def document_frequencies(documents: DataFrame, terms: list[str]) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, seen = Vectorizer(terms, np.ones(len(terms))), np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[list(finder.counts(text.as_py()))] += 1
            seen[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen), dtype=np.int32)), pa.array(seen)], ["place", "n"])

    found = np.zeros(len(terms) + 1, np.int64)
    for r in documents.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        found[r["place"]] = r["n"]
    return int(found[-1]), found[:-1]


def fit(documents: DataFrame, labels: DataFrame, held_out: Column, sample: int = 6000, terms: int = 1000, neighbours: int = 15) -> Scorer:
    """Learns from at most about ``sample`` labelled documents for which
    ``held_out`` (over doc_id) is false, chosen by a hash of doc_id.  The vocabulary
    is the ``terms`` character runs that tell these examples apart best; how rare
    each is is counted over all documents."""
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    examples = (documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
                .dropDuplicates(["doc_id"]).repartition(max(1, sample // 500), "doc_id").persist())
    chosen_terms = choose_terms(examples, terms)
    rows = examples.orderBy("doc_id").toArrow()
    examples.unpersist()
    total, holding = document_frequencies(documents, chosen_terms)
    rarity = np.log((total + 1) / (holding + 1))
    vector = Vectorizer(chosen_terms, rarity).vector
    return Scorer(chosen_terms, rarity, [vector(text) for text in rows["text"].to_pylist()], rows["label"].to_numpy().astype(float), rows["doc_id"].to_numpy(), neighbours)


def score_documents(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``evidence``, the doc_ids of the
    labelled examples that voted, nearest first.

    Only the text is looked at; doc_id serves to keep a labelled document from
    voting for itself.  Null, empty and unusual texts without any known
    term get half the share of the label among the examples.  Input columns
    named score or evidence are replaced.
    """
    # Plain data, so that workers need not have this package; a worker builds the scorer once and keeps it there.
    shared = documents.sparkSession.sparkContext.broadcast({"parts": scorer.parts})

    @F.arrow_udf("struct<score: double, evidence: array<long>>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kept = shared.value
        scorer = kept.get("scorer") or kept.setdefault("scorer", Scorer(*kept["parts"]))
        for texts, ids in batches:
            scores = [scorer.score(t.as_py(), own.as_py()) for t, own in zip(texts, ids, strict=True)]
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in scores], pa.float64()), pa.array([e for _, e in scores], pa.list_(pa.int64()))],
                                             ["score", "evidence"])

    return documents.withColumn("_judged", judge("text", "doc_id")).withColumns(
        {"score": F.col("_judged.score"), "evidence": F.col("_judged.evidence")}).drop("_judged")
