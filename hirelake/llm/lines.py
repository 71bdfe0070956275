"""Removing passages of several lines that repeat across documents.

A hash rolls over each two neighbouring lines, blank lines between them
included.  A pair that stood at an earlier place marks its lines, and marked
pairs that overlap join into one passage, so a shared passage of two or more
lines goes as a whole, from its first line to its last, wherever it stands.
The first place of every line stays.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.staging import staged

BLANK = " \t\n\x0b\x0c\r"


def _pairs(documents: DataFrame) -> DataFrame:
    """Hashes of each two neighbouring lines that are not blank, with the blank lines between them:
    doc_id, version (of the text), start, n_lines, h1, h2."""
    lines = (documents.filter(F.col("text").contains("\n"))
             .select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n", -1).alias("_lines"))
             .select("doc_id", "version", F.transform("_lines", lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(F.lit(1), x).alias("b"))).alias("_hashes"),
                     F.filter(F.transform("_lines", lambda x, i: F.when(F.trim(x, F.lit(BLANK)) != "", i)), lambda i: i.isNotNull()).alias("_full")))

    def pair(start: Column, k: Column) -> Column:
        n = F.get("_full", k + 1) - start + 1
        content = F.slice("_hashes", start + 1, n)
        return F.struct(start.alias("start"), n.alias("n_lines"), F.xxhash64(content).alias("h1"), F.hash(F.lit(1), content).alias("h2"))

    return (lines.select("doc_id", "version", F.explode(F.transform("_full", pair)).alias("_pair"))
            .select("doc_id", "version", "_pair.*").filter("n_lines is not null"))


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with later copies of repeated multi-line passages taken out of
    ``text``, ``n_chars`` brought up to date where the table has it, and
    ``removed_lines`` added.

    Of equal line pairs the one in the smallest doc_id, and there the first, stays;
    copies that overlap it stay too.  A line that repeats without a neighbour stays.
    Every input row gives one row; a text may become empty.  Texts that are
    null, empty or of one line stay as they are.  An input column named
    removed_lines is replaced.  Rows with the same doc_id and text are one
    document and get the same result.  Hashes only find candidates: pairs that
    share a hash but not their bytes stay.
    """
    # Texts without an id, or with the same one, are told apart by a part of their hash.
    text_place = F.coalesce("doc_id", F.lit(-1)).cast("decimal(19,0)") * F.lit(10 ** 8).cast("decimal(9,0)") + F.pmod("version", F.lit(10 ** 8)).cast("decimal(9,0)")
    place = (text_place.cast("decimal(28,0)") * F.lit(2 ** 31).cast("decimal(10,0)") + F.col("start")).cast("decimal(38,0)")
    pairs = staged(_pairs(documents.select("doc_id", "text")), "pairs").withColumn("place", place)
    repeated = pairs.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).filter("n > 1").drop("n")
    found = F.struct("start", "n_lines", "h1", "h2", (F.col("place") - F.col("first") >= F.col("n_lines")).alias("later"))
    marks = (pairs.join(repeated, ["h1", "h2"]).groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
             .agg(F.collect_set(found).alias("_marks")))
    rows = documents.select("doc_id", "text", F.struct(*[c for c in documents.columns if c != "text"]).alias("_row"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_version"))
    marked = staged(rows.join(marks.hint("shuffle_hash"), same, "left").select("doc_id", "text", "_row", "_marks"), "marked")
    bytes_of = (marked.filter("_marks is not null").select(F.split("text", "\n", -1).alias("_lines"), "_marks")
                .select(F.explode(F.transform("_marks", lambda m: F.struct(
                    m["h1"].alias("h1"), m["h2"].alias("h2"), F.array_join(F.slice("_lines", m["start"] + 1, m["n_lines"]), "\n").alias("content")))).alias("_c"))
                .select("_c.*"))
    clashes = staged(bytes_of.groupBy("h1", "h2").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a != b").select("h1", "h2"), "clashes")
    later = F.filter("_marks", lambda m: m["later"])
    if not clashes.isEmpty():
        marked = _without(marked, clashes)
    ranges = F.array_sort(F.transform(later, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["n_lines"]).alias("end"))))
    # Overlapping ranges end where the next one starts.
    gone = F.transform("_ranges", lambda x, k: F.struct(x["start"].alias("start"), F.least(x["end"], F.get("_ranges", k + 1)["start"]).alias("end")))
    return _cut(marked.withColumn("_ranges", ranges).withColumn("_gone", gone), documents)


def _without(marked: DataFrame, clashes: DataFrame) -> DataFrame:
    """Marks whose hashes stand for different bytes taken out."""
    bad = (marked.select("doc_id", F.xxhash64("text").alias("_version"), F.explode("_marks").alias("_mark"))
           .join(clashes, (F.col("_mark.h1") == F.col("h1")) & (F.col("_mark.h2") == F.col("h2")))
           .groupBy(F.col("doc_id").alias("_doc"), "_version").agg(F.collect_set("_mark").alias("_bad")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_version"))
    return (marked.join(bad, same, "left").withColumn("_marks", F.when(F.col("_bad").isNull(), F.col("_marks")).otherwise(F.array_except("_marks", "_bad")))
            .select("doc_id", "text", "_row", "_marks"))


def _cut(marked: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` with the line ranges in ``_gone``, which are in order, taken out of the text."""
    changed = F.size("_gone") > 0
    lines = F.when(changed, F.split("text", "\n", -1))

    def between(k: Column) -> Column:
        """The lines from the end of the range before the k-th to its start."""
        start = F.coalesce(F.get("_gone", k - 1)["end"], F.lit(0))
        return F.slice("_split", start + 1, F.coalesce(F.get("_gone", k)["start"], F.size("_split")) - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_gone")), between)), "\n")
    removed = F.aggregate("_gone", F.lit(0), lambda total, x: total + x["end"] - x["start"])
    cut = marked.withColumn("_split", lines).select(
        "_row", F.when(changed, kept).otherwise(F.col("text")).alias("text"),
        changed.alias("_changed"), F.when(changed, removed).otherwise(0).alias("removed_lines"))
    columns = {c: F.col("_row")[c] for c in documents.columns if c not in ("text", "removed_lines")}
    if "n_chars" in columns:
        counted = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.coalesce("_changed", F.lit(False)), counted).otherwise(columns["n_chars"])
    return cut.select(*[F.col("text") if c == "text" else columns[c].alias(c) for c in documents.columns if c != "removed_lines"], "removed_lines")
