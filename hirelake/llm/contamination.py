"""Finding and removing benchmark passages in documents.

A generalised suffix automaton holds every word sequence of the benchmark items.
A document's words run through it one by one; the automaton's state stands for
the longest run of words up to here that some item has too.  Wherever that run
ends with a whole window of an item (``window`` words, or all words of a shorter
item), the window's words are hit.  Only the automaton is sent to the tasks; the
documents are neither shuffled nor cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.staging import staged

#: Lower-cases A-Z and blanks everything but letters, digits and bytes of non-ASCII characters.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.encode().translate(_PLAIN).split() if text else []


class SuffixAutomaton:
    """All word sequences of several items.

    ``steps[s]`` maps a word to the next state, ``longest[s]`` is the length of
    the longest sequence of state ``s``, and ``shorter[s]`` the state of its
    longest suffix that stands in more places.  ``ends[s]`` lists the windows
    that end wherever ``s`` is reached: (length, places of the items), longest first.
    """

    def __init__(self, items: list[list[bytes]], window: int):
        self.steps, self.longest, self.shorter = [{}], [0], [-1]
        for item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        own: list[dict[int, list[int]]] = [{} for _ in self.steps]
        for place, item in enumerate(items):
            length = min(window, len(item))
            state, matched = 0, 0
            for word in item:
                state, matched = self.steps[state][word], matched + 1
                while self.longest[self.shorter[state]] >= length:
                    state = self.shorter[state]
                if matched >= length:
                    owners = own[state].setdefault(length, [])
                    if not owners or owners[-1] != place:
                        owners.append(place)
        self.ends: list[tuple] = [()] * len(own)
        for state in sorted(range(1, len(own)), key=self.longest.__getitem__):
            above = self.ends[self.shorter[state]]
            mine = tuple((length, tuple(own[state][length])) for length in sorted(own[state], reverse=True))
            self.ends[state] = mine + above if mine else above

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence of ``last`` followed by ``word``."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new = len(self.steps)
        self.steps.append({})
        self.longest.append(self.longest[last] + 1)
        self.shorter.append(0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            known = self.steps[last][word]
            self.shorter[new] = known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, state: int) -> int:
        """Takes the sequences of ``state`` that are no longer than that of ``last`` plus one word into a state of their own."""
        new = len(self.steps)
        self.steps.append(dict(self.steps[state]))
        self.longest.append(self.longest[last] + 1)
        self.shorter.append(self.shorter[state])
        self.shorter[state] = new
        while last >= 0 and self.steps[last].get(word) == state:
            self.steps[last][word] = new
            last = self.shorter[last]
        return new


def scan(words: list[bytes], steps: list[dict], longest: list[int], shorter: list[int], ends: list[tuple]) -> tuple[int, list[int], set[int]]:
    """The length of the longest run shared with an item, the places of the hit
    words and the places of the items whose windows occur."""
    state = matched = top = free = 0
    hits, items = [], set()
    for k, word in enumerate(words):
        after = steps[state].get(word)
        while after is None and state:
            state = shorter[state]
            matched = longest[state]
            after = steps[state].get(word)
        if after is None:
            continue
        state = after
        matched += 1
        if matched > top:
            top = matched
        if ends[state]:
            reach = 0
            for length, owners in ends[state]:
                if length <= matched:
                    reach = reach or length
                    items.update(owners)
            if reach:
                hits.extend(range(max(free, k + 1 - reach), k + 1))
                free = k + 1
    return top, hits, items


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items (id, words) in blocks of about ``block_words`` words, one block in memory at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").filter("text is not null").distinct()
    # Two characters are the least that a word and the blank after it take.
    size = items.agg(F.sum(F.length("text"))).head()[0] or 0
    count = max(1, -(-size // (2 * block_words)))
    for block in range(count):
        part = items.filter(F.pmod(F.xxhash64("text", "item"), F.lit(count)) == block)
        yield [(r["item"], words_of(r["text"])) for r in part.toLocalIterator()]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 1_000_000) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` (0-based places of the words inside
    an occurring window), ``items`` (ids of the items with such windows, as sorted
    strings) and ``longest``, the length of the longest run of words that an item has too.

    Null, empty and wordless texts have no words and no hits; items without words
    match nothing, and a null item_id reads as ''.  Rows with one item_id are one
    item whose texts are all looked for.  Repeated documents are judged alike, an
    empty benchmark hits nothing, and input columns of the four names are replaced.
    A larger benchmark is taken in blocks of ``block_words`` words, so the memory
    of a task does not grow with it.
    """
    names = ("n_words", "hits", "items", "longest")
    found = documents.drop(*names).withColumns({"hits": F.array().cast("array<int>"), "items": F.array().cast("array<string>"),
                                                "longest": F.lit(0), "n_words": F.lit(0)})
    for number, block in enumerate(_blocks(benchmark, block_words)):
        if number:
            found = staged(found, "contamination")
        match = _matcher(documents, block, window)
        found = (found.withColumn("_found", match("text")).withColumns({
            "hits": F.array_union("hits", "_found.hits"), "items": F.array_union("items", "_found.items"),
            "longest": F.greatest("longest", "_found.longest"), "n_words": F.col("_found.n_words")}).drop("_found"))
    return found.withColumns({"hits": F.array_sort("hits"), "items": F.array_sort("items")})


def _matcher(documents: DataFrame, block: list[tuple[str, list[bytes]]], window: int):
    automaton = SuffixAutomaton([words for _, words in block], window)
    plain = ([item for item, _ in block], automaton.steps, automaton.longest, automaton.shorter, automaton.ends)
    shared = documents.sparkSession.sparkContext.broadcast(plain)

    @F.arrow_udf("struct<n_words: int, hits: array<int>, items: array<string>, longest: int>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, *states = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text.as_py())
                longest, hits, items = scan(words, *states)
                rows.append((len(words), hits, [names[i] for i in items], longest))
            counts, hits, items, longest = zip(*rows) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int32()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int32())],
                ["n_words", "hits", "items", "longest"])

    return match


def cut_words(text: str, places: list[int]) -> str:
    """``text`` without the words at the given places (sorted) and what stands between neighbouring ones."""
    content = text.encode()
    spans = [m.span() for m in _WORD.finditer(content)]
    kept, done = [], 0
    for k, place in enumerate(places):
        start, end = spans[place]
        if k and places[k - 1] == place - 1:
            done = end
            continue
        kept.append(content[done:start])
        done = end
    return b"".join([*kept, content[done:]]).decode()


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages: windows that occur are cut out of
    the text, and a document with more than ``coverage`` of its words hit goes as a
    whole.  All other rows stay as they are, null and empty texts included."""
    found = find_contamination(documents.select(F.struct(*documents.columns).alias("_row"), "text"), benchmark, window)

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hits in batches:
            yield pa.array([cut_words(t, h) if h else t for t, h in zip(texts.to_pylist(), hits.to_pylist(), strict=True)], pa.string())

    kept = found.filter(F.size("hits") <= F.col("n_words") * coverage).withColumn("_text", cut("text", "hits"))
    changed: dict[str, Column] = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.size("hits") > 0, F.length("_text")).otherwise(F.col("_row")["n_chars"]).cast(documents.schema["n_chars"].dataType)
    return kept.select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in documents.columns])


def summarise(found: DataFrame) -> DataFrame:
    """Counts and a digest of the items per document of ``find_contamination``."""
    hit = F.size("hits").cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "longest")
