"""Mixing sources to target weights by Sainte-Laguë apportionment.

Documents are dealt to shards of bounded size, those of a small source to few of
them, so that a source has enough words wherever it takes part.  Inside each shard the words to
take are cut into equal blocks, and every block goes to the source with the
highest quotient ``votes / (2 * blocks so far + 1)``: integer quotas, unbiased
between large and small sources.  A source then takes its quota as a run of
blocks from a seeded start over its seeded document order, going round as often
as the quota asks.  Everything is DataFrame work; the widest window holds one
source of one shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import staged

BLANK = r"\x20\x09-\x0D"
#: The least share of a shard's words that a source brings to each shard it takes part in, unless it has fewer in all.
CELL_SHARE = 0.2


def count_words(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks; null has none."""
    one_each = F.regexp_replace(text, f"[{BLANK}]*+[^{BLANK}]++[{BLANK}]*+", "x")
    return F.coalesce(F.length(F.translate(one_each, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``target`` words per row of (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  The
    total is ``share`` of all words; a source gets at most ``limit`` times its
    size, and what exceeds that is shared again by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_room = Window.orderBy("_room", "_place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sources.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(limit))
              .withColumn("_room", F.col("_cap") / F.col("_weight"))
              .withColumn("_total", F.sum("source_size").over(everything) * float(share)))
    # Sources fill up in the order of cap / weight; the level is the words per
    # unit of weight at which the rest of the total is used up.
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(by_room), F.lit(0.0))
    still = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_room), F.lit(0.0))
    levels = ranked.withColumn("_level", left / still)
    level = F.min(F.when(F.col("_level") <= F.col("_room"), F.struct("_room", "_place", "_level"))).over(everything)["_level"]
    return (levels.withColumn("target", F.coalesce(F.least("_cap", F.col("_weight") * level), F.col("_cap")))
            .select("source", "source_size", "target"))


def block_quotas(cells: DataFrame, block_words: int) -> DataFrame:
    """``blocks`` for every (shard, source) with positive ``votes`` (words wanted).

    Only quotients near the cut are ranked: rounding moves a source by at most
    its share of half the number of sources, so the blocks below that are sure.
    """
    shard = Window.partitionBy("shard")
    slack = F.col("votes") / F.sum("votes").over(shard) * (F.count(F.lit(1)).over(shard) + 1) / 2 + 1
    ideal = F.col("votes") / block_words
    known = (cells.filter("votes > 0").withColumn("_slack", slack)
             .withColumn("_sure", F.greatest(F.lit(0), F.floor(ideal - F.col("_slack"))))
             .withColumn("_open", F.round(F.sum("votes").over(shard) / block_words) - F.sum("_sure").over(shard)))
    tried = known.withColumn("_k", F.explode(F.sequence(F.col("_sure") + 1, F.ceil(ideal + F.col("_slack")) + 1)))
    highest = Window.partitionBy("shard").orderBy((F.col("votes") / (2 * F.col("_k") - 1)).desc(),
                                                  F.col("source").asc_nulls_last(), "_k")
    won = tried.withColumn("_won", (F.row_number().over(highest) <= F.col("_open")).cast("long"))
    return won.groupBy("shard", "source").agg((F.first("_sure") + F.sum("_won")).alias("blocks"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                block_words: int = 4, shard_words: int = 100_000, seed: int = 17) -> DataFrame:
    """Words to take from each document: doc_id, source, size, source_size,
    target (the source's) and taken, one row per input row.

    ``taken`` counts repeats and never exceeds ``limit`` times the size (a whole
    number).  A null source is a source of its own, null and blank texts have
    size 0, equal rows are separate documents, and an empty table gives no rows.
    The same table and seed give the same result however it is partitioned.
    """
    chosen = _runs(documents, weights, share, limit, block_words, shard_words, seed)
    return chosen.select("doc_id", "source", "size", "source_size", "target", "taken")


def _runs(documents: DataFrame, weights: Sequence[float], share: float, limit: float, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """The columns of ``mix_sources``, and what ``taken`` consists of: ``rounds``
    times all words, and ``parts``, runs of ``n`` words from word ``at`` (0-based)."""
    sized = staged(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    total = sized.agg(F.sum("size")).head()[0] or 0
    shards = max(1, -(-total // shard_words))
    sources = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    spread = sources.select(F.col("source").alias("_name"), F.least(F.lit(shards), F.ceil((F.col("source_size") + 1) / (CELL_SHARE * shard_words))).alias("_spread"))
    first = F.shiftright(F.xxhash64(F.lit(seed + 3), "source"), 1)
    dealt = (sized.join(spread, F.col("source").eqNullSafe(F.col("_name")))
             .withColumn("shard", F.pmod(first + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_spread")), F.lit(shards))).drop("_name", "_spread"))
    cells = dealt.groupBy("shard", "source").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(sources, weights, share, limit).withColumnRenamed("source", "_source")
    wanted = staged(cells.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                    .withColumn("votes", F.col("target") * F.col("cell_size") / F.greatest("source_size", F.lit(1))), "votes")
    quotas = block_quotas(wanted, block_words).select(F.col("shard").alias("_qshard"), F.col("source").alias("_qsource"), "blocks")
    plan = (wanted.join(quotas, (F.col("shard") == F.col("_qshard")) & F.col("source").eqNullSafe(F.col("_qsource")), "left")
            .select(F.col("shard").alias("_shard"), F.col("source").alias("_source"), "cell_size", "source_size", "target",
                    F.least(F.coalesce("blocks", F.lit(0)) * block_words,
                            F.floor(F.col("cell_size") * float(limit))).alias("_take")))
    room = F.greatest("cell_size", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "shard", "source"), F.ceil(room / block_words)) * block_words
    order = (Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 2), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (dealt.withColumn("_end", F.sum("size").over(order))
              .join(plan, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_from", start).withColumn("_rest", F.col("_take") % room))

    def part(shift: Column) -> Column:
        begin = F.col("_end") - F.col("size")
        first = F.greatest(begin, F.col("_from") - shift)
        n = F.greatest(F.lit(0), F.least(F.col("_end"), F.col("_from") + F.col("_rest") - shift) - first)
        return F.struct((first - begin).cast("long").alias("at"), n.cast("long").alias("n"))

    # A run that passes the last document goes on at the first.
    parts = [part(F.lit(0)), part(F.col("cell_size"))]
    rounds = F.floor(F.col("_take") / room)
    taken = F.when(F.col("size") > 0, rounds * F.col("size") + parts[0]["n"] + parts[1]["n"]).otherwise(0)
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), rounds.alias("rounds"), F.array(*parts).alias("parts"))


def mixed_texts(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                block_words: int = 4, shard_words: int = 100_000, seed: int = 17) -> DataFrame:
    """The mixture itself, in the columns of ``documents``: each document as often
    as it is taken.  Where a run of chosen words starts or ends inside a document,
    exactly the chosen words are the text.

    ``n_chars`` follows the text where the table has it.  Documents without words
    are not taken.  Rows with equal doc_id, source and size are taken alike.
    """
    size = count_words(F.col("text"))
    plan = (_runs(documents, weights, share, limit, block_words, shard_words, seed).filter("taken > 0")
            .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), F.col("size").alias("_words"))
            .agg(F.max(F.struct("taken", "rounds", "parts")).alias("_plan")))
    rows = documents.select("doc_id", "source", "text", size.alias("_size"), F.struct(*documents.columns).alias("_row"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from")) & (F.col("_size") == F.col("_words"))
    # A piece is a word with the blanks before it; blanks at the end are one more.
    words = F.split("text", f"(?<=[^{BLANK}])(?=[{BLANK}])")

    def cut(part: Column) -> Column:
        pieces = part["n"] + (part["at"] + part["n"] == F.col("_size")).cast("int")
        text = F.array_join(F.slice(words, (part["at"] + 1).cast("int"), pieces.cast("int")), "")
        return (F.when(part["n"] == F.col("_size"), F.col("text"))
                .when(part["at"] > 0, F.ltrim(text, F.lit(" \t\n\x0b\x0c\r"))).otherwise(text))

    parts = F.transform(F.filter("_plan.parts", lambda x: x["n"] > 0), cut)
    texts = F.concat(F.array_repeat("text", F.col("_plan.rounds").cast("int")), parts)
    taken = rows.join(plan, same).select("_row", F.explode(texts).alias("_text"))
    changed = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("_text").cast(documents.schema["n_chars"].dataType)
    return taken.select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in documents.columns])
