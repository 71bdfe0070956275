"""Job texts read as words: how well they fit each search category, and which known
skills they name."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.analytics import identified
from hirelake.session import by_length, ship_by_value, staged

ship_by_value(sys.modules[__name__])

#: Phrases of up to so many words are looked up directly.
PHRASE = 4
_PLAIN = re.compile("[a-z0-9]+")
_PLAIN_SKILL = re.compile("[a-z0-9+#]+")


class _Kept(dict):
    """For ``str.translate``: characters of some Unicode categories, or of ``others``, stay
    and all others become spaces.  Each character is looked up once."""

    def __init__(self, kinds: str, others: str):
        super().__init__()
        self.kinds, self.others = kinds, others

    def __missing__(self, code: int) -> int:
        c = chr(code)
        self[code] = code if c in self.others or unicodedata.category(c)[0] in self.kinds else 32
        return self[code]


_KEPT: dict[tuple[str, str], _Kept] = {}


def runs(text: str, kinds: str, others: str = "") -> list[str]:
    """The longest runs of characters of some Unicode categories, or of ``others``."""
    if (kinds, others) not in _KEPT:
        _KEPT[kinds, others] = _Kept(kinds, others)
    return [w for w in text.translate(_KEPT[kinds, others]).split(" ") if w]


def search_terms(text: str) -> list[str]:
    """Runs of letters and digits in lower case, without accents."""
    if text.isascii():
        return _PLAIN.findall(text.lower())
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return runs(bare.lower(), "LN")


def skill_words(text: str) -> list[str]:
    """Runs of letters, marks, digits, + and # in lower case; accents count."""
    if text.isascii():
        return _PLAIN_SKILL.findall(text.lower())
    return runs(unicodedata.normalize("NFC", text).lower(), "LMN", "+#")


def _terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([search_terms(t.as_py() or "") for t in texts], pa.list_(pa.string()))


def _words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([skill_words(t.as_py() or "") for t in texts], pa.list_(pa.string()))


def _read_as(rule, text: Column) -> Column:
    return F.arrow_udf(rule, "array<string>")(text)


def naming(texts: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``known``, a staged table, with ``key`` of each text whose array words holds its
    phrase, one to PHRASE words joined by spaces.  A row may repeat.

    Only the places of a text whose word begins a known phrase go on, so that few rows
    are shuffled even if there are too many phrases to send them to every task."""
    first = lambda phrase: F.split_part(phrase, F.lit(" "), F.lit(1))
    begins = staged(known.select(first("phrase").alias("first")).distinct(), "first-words")
    ahead = F.transform("words", lambda _, i: F.array_join(F.slice("words", i + 1, PHRASE), " "))
    places = (texts.select(key, F.explode(F.array_distinct(ahead)).alias("ahead")).withColumn("first", first("ahead"))
              .join(by_length(begins), "first", "left_semi"))
    each = F.array_distinct(F.array(*[F.substring_index("ahead", " ", n) for n in range(1, PHRASE + 1)]))
    return places.select(key, F.explode(each).alias("phrase")).join(by_length(known), "phrase")


def search_relevance(categories: DataFrame, jobs: DataFrame, searches: DataFrame) -> DataFrame:
    """job_category, job_id, score and found_by_search for every job whose title or
    description holds a keyword of the category.

    ``jobs`` holds one row per job, ``searches`` the (job_category, job_id) pairs that
    searches returned, repeated or not.  The score is BM25 with k1 = 1.2 and b = 0.75."""
    keywords = categories.select("job_category", F.explode(_read_as(_terms, F.col("keywords"))).alias("term")).distinct()
    text = F.concat_ws(" ", F.coalesce("job_title", F.lit("")), F.coalesce("job_description", F.lit("")))
    read = staged(jobs.select("job_id", _read_as(_terms, text).alias("terms")), "job-terms").withColumn("length", F.size("terms"))
    total, mean = read.agg(F.count(F.lit(1)), F.avg("length")).head()
    held = (read.select("job_id", "length", F.explode("terms").alias("term")).join(keywords.select("term").distinct(), "term")
            .groupBy("job_id", "length", "term").agg(F.count(F.lit(1)).alias("f")))
    held = staged(held, "keyword-counts")
    jobs_with = held.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean or 1.0))
    scores = (held.join(jobs_with, "term").select("job_id", "term", weight.alias("weight")).join(keywords, "term")
              .groupBy("job_category", "job_id").agg(F.sum("weight").alias("score")))
    found = searches.select("job_category", "job_id").distinct().withColumn("_found", F.lit(True))
    return scores.join(found, ["job_category", "job_id"], "left").select("job_category", "job_id", "score", F.coalesce("_found", F.lit(False)).alias("found_by_search"))


def unlisted_skills(records: DataFrame) -> DataFrame:
    """job_id, skill and listed_by (jobs that list the skill) for every known skill that a
    description of the job names and that none of its records lists.

    A skill is known if any job lists it, and equals others with the same words.
    Descriptions are read as words where their records are, so that no text is shuffled
    or sorted.  Their phrases of up to PHRASE words meet the skills; longer skills are
    found by their first words and then compared whole."""
    rows = identified(records)
    listed = staged(rows.select("job_id", F.explode("list_of_skills").alias("_s")).distinct()
                    .select("job_id", _read_as(_words, F.col("_s")).alias("words")).filter(F.size("words") > 0).distinct(), "listed-skills")
    known = staged(listed.groupBy("words").agg(F.count(F.lit(1)).alias("listed_by")).select(
        F.array_join("words", " ").alias("skill"), (F.size("words") > PHRASE).alias("long"), F.array_join(F.slice("words", 1, PHRASE), " ").alias("phrase"), "listed_by"), "known-skills")
    texts = staged(rows.filter("job_description is not null").select("job_id", _read_as(_words, F.col("job_description")).alias("words")), "description-words")
    met = staged(naming(texts, "job_id", known).select("job_id", "skill", "long", "listed_by").distinct(), "named-skills")
    padded = lambda words: F.concat(F.lit(" "), words, F.lit(" "))
    whole = texts.join(by_length(met.filter("long")), "job_id").filter(padded(F.array_join("words", " ")).contains(padded(F.col("skill"))))
    named = met.filter("not long").select("job_id", "skill", "listed_by").unionByName(whole.select("job_id", "skill", "listed_by").distinct())
    mine = listed.select("job_id", F.array_join("words", " ").alias("skill"))
    return named.join(mine.hint("merge"), ["job_id", "skill"], "left_anti")
