"""How far the sources of a corpus differ in their use of words, per language.

Each term has a smoothed share of a source's words, and two sources differ in a
term by ``(p - q)^2 / (p + q)``.  The sum over all terms needs only how many
terms occur ``a`` times in one source and ``b`` times in the other.  For every
(source, count) the terms are kept as a bitmap: the number of set bits of two
bitmaps' AND is such a cell, and terms that a source lacks follow by complement.
Terms are dealt to tasks by how frequent they are, so the terms of a task share
few different counts, and each task compares the sources in blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import staged

#: Shares are counted in units of this.
UNIT = 1_000_000_000
#: Terms of one set of bitmaps, sources compared in one task, and counted terms that a task holds at once.
BITS, SOURCES, HELD = 512, 64, 300_000

#: Lower-cases A-Z and blanks all other ASCII characters but letters.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it).  Terms are
    runs of ASCII letters and non-ASCII characters with A-Z lower-cased.  A row
    with the term '' stands for every (lang, source), also those without terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array(n.keys(), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            seen.clear()

        for batch in batches:
            langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
            for lang, source, text in zip(langs, sources, batch["text"], strict=True):
                n, docs = seen.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                terms = text.as_py().encode().translate(_LETTERS).split()
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in seen.values()) > HELD:
                yield from flush()
        yield from flush()

    filled = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (filled.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, words: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (words + 2 * terms)), exact for counts of any size."""
    whole = (count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", whole, (words + 2 * terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b (source numbers, a < b) and value: the summed difference of each two
    sources over the terms of one set.  Rows are (source number, its block, words,
    terms, term, n); a row without a term stands for each source, its n is the size of the set."""
    rows = pa.Table.from_batches(batches)
    first, last = rows["first"][0].as_py(), rows["last"][0].as_py()
    whole = rows.filter(pc.is_null(rows["term"])).sort_by("number")
    numbers, blocks = whole["number"].to_numpy(), whole["block"].to_numpy()
    rows = rows.filter(pc.is_valid(rows["term"]))
    terms = rows["term"].combine_chunks().dictionary_encode()
    size, place = whole["n"][0].as_py(), terms.indices.to_numpy()
    source, n = np.searchsorted(numbers, rows["number"].to_numpy()), rows["n"].to_numpy()

    # One bitmap of the terms per (source, count), the bitmaps of a source side by side.
    order = np.lexsort((n, source))
    source, n, place = source[order], n[order], place[order]
    new = np.ones(len(n), bool)
    new[1:] = (source[1:] != source[:-1]) | (n[1:] != n[:-1])
    level = np.cumsum(new) - 1
    bitmaps = np.zeros((int(new.sum()), -(-size // 64)), np.uint64)
    np.bitwise_or.at(bitmaps, (level, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    bounds = np.searchsorted(source[new], np.arange(len(numbers) + 1))
    counts = n[new].tolist()

    shares = []
    for k, (words, kept) in enumerate(zip(whole["words"].to_pylist(), whole["terms"].to_pylist(), strict=True)):
        shares.append(np.array([1 + UNIT * (c + 2) // (words + 2 * kept) for c in [0, *counts[bounds[k]:bounds[k + 1]]]], np.int64))
    out = []
    for a in range(len(numbers)):
        for b in range(a + 1, len(numbers)):
            if {blocks[a], blocks[b]} != {first, last}:
                continue
            mine, other = bitmaps[bounds[a]:bounds[a + 1]], bitmaps[bounds[b]:bounds[b + 1]]
            cells = np.zeros((len(mine) + 1, len(other) + 1), np.int64)
            for word in range(bitmaps.shape[1]):
                cells[1:, 1:] += np.bitwise_count(mine[:, word, None] & other[None, :, word])
            cells[1:, 0] = np.bitwise_count(mine).sum(1) - cells[1:, 1:].sum(1)
            cells[0, 1:] = np.bitwise_count(other).sum(1) - cells[1:, 1:].sum(0)
            cells[0, 0] = size - cells.sum()
            i, j = np.nonzero(cells)
            p, q = shares[a][i], shares[b][j]
            out.append((numbers[a], numbers[b], int((cells[i, j] * ((p - q) ** 2 // (p + q))).sum())))
    left, right, value = zip(*out) if out else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array(value, pa.int64())], ["a", "b", "value"])


def audit_sources(documents: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank, 1 being the largest value.

    Part ``pair`` compares a source with each other source of its language over
    all terms that stand in at least ``min_docs`` documents of the language; part
    ``term`` names the ``top_terms`` terms that the source uses more than its
    language as a whole.  Equal values rank by item.  A null text, lang or source
    reads as ''.  Repeated rows are documents of their own.  A language without
    kept terms has pairs of value 0, a single source has none, and an empty table
    gives no rows.
    """
    counts = staged(count_terms(documents), "term-counts")
    kept = staged(counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
                  .filter(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_words"))
    used = counts.filter("term != ''").drop("docs").join(kept, ["lang", "term"])
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = staged(counts.filter("term = ''").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
                     .withColumn("number", F.row_number().over(by_name)).fillna(0, ["words", "terms", "lang_words"]), "sources")

    p, q = share(F.col("n"), F.col("words"), F.col("terms")), share(F.col("total"), F.col("lang_words"), F.col("terms"))
    more = (used.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
            .filter("p > q").select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = more.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms)

    sums = staged(_pair_sums(used, kept, sources), "source-pairs")
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    one, other = (sources.select("lang", F.col("number").alias(n), F.col("source").alias(s)) for n, s in (("a", "source"), ("b", "item")))
    pairs = (one.join(other, "lang").filter("a != b").join(both, ["lang", "a", "b"], "left")
             .select("lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(top.withColumn("part", F.lit("term")).select(*columns))


def _pair_sums(used: DataFrame, kept: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, a, b and the summed difference of each two sources of a language."""
    # Terms about as frequent as each other share a class, which is dealt to sets of about BITS terms.
    frequency = F.floor(F.log2("total")).cast("int")
    # Written first, these few rows are known to be small and join without moving the terms.
    classes = staged(kept.groupBy("lang", frequency.alias("class")).agg(F.ceil(F.count(F.lit(1)) / BITS).alias("sets")), "term-classes")
    number = F.pmod(F.xxhash64("term"), F.col("sets")).cast("int")
    rows = used.withColumn("class", frequency).join(classes, ["lang", "class"]).withColumn("set", number)
    sets = kept.withColumn("class", frequency).join(classes, ["lang", "class"]).groupBy("lang", "class", number.alias("set")).agg(F.count(F.lit(1)).alias("n"))
    known = sources.select("lang", "source", "number", "words", "terms", F.floor((F.col("number") - 1) / SOURCES).cast("int").alias("block"))
    everyone = sets.join(known, "lang").withColumn("term", F.lit(None).cast("string"))
    columns = ["lang", "class", "set", "number", "block", "words", "terms", "term", "n"]
    all_rows = rows.join(known, ["lang", "source"]).select(*columns).unionByName(everyone.select(*columns))
    # Every two blocks of sources meet in one task; a source goes where its block takes part.
    last = known.groupBy("lang").agg(F.max("block").alias("blocks"))
    spread = (all_rows.join(last, "lang").withColumn("with", F.explode(F.sequence(F.lit(0), "blocks")))
              .select(*columns, F.least("block", "with").alias("first"), F.greatest("block", "with").alias("last")))
    keys = ["lang", "class", "set", "first", "last"]

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in compare_sources(batches):
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()] * len(found), pa.string()), *found.columns], ["lang", "a", "b", "value"])

    return (spread.groupBy(*keys).applyInArrow(compare, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
