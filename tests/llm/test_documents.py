"""Operators over documents, against brute force on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.llm import lines, mixing, near_duplicates, personal_data, repeats, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = words(1, 120), " ".join(words(2, 60))
    edited = base[:40] + ["changed"] + base[41:]
    return [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited)), (4, " ".join(words(3, 90))),
            (5, " ".join(words(4, 50)) + "\n" + passage), (6, passage + "\n" + " ".join(words(5, 50))),
            (7, None), (8, ""), (9, " \n "), (10, "é" * 300), (11, "short text"), (11, "short text"), (12, "ab" * 5000), (None, "no id")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(d, t, ["a", "b", None][k % 3], "en", None if t is None else len(t)) for k, (d, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def repeated_bytes_removed(texts, window):
    seen = Counter(b[i:i + window] for _, b in texts for i in range(len(b) - window + 1))
    for doc, b in texts:
        gone = set()
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone.update(range(i, i + window))
        yield doc, len(b), len(gone), hashlib.sha256(bytes(x for i, x in enumerate(b) if i not in gone)).hexdigest()


@pytest.mark.parametrize("task_pieces", [20_000, 1])
def test_repeats_match_brute_force(documents, texts, monkeypatch, task_pieces):
    monkeypatch.setattr(repeats, "TASK_PIECES", task_pieces)
    found = repeats.digests(repeats.remove_repeats(documents)).collect()
    expected = repeated_bytes_removed([(d, (t or "").encode()) for d, t in texts], 200)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found if r.doc_id) == sorted(x for x in expected if x[0])
    assert len(found) == len(texts)


def test_cut_counts_maximal_runs():
    assert repeats.cut(b"0123456789", [(1, 3), (3, 5), (2, 4), (7, 8)]) == (b"05689", 2)


def test_near_duplicates(documents):
    classes = {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (11, 11)} <= classes
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 8, 9, 10, 11, 12, None])


def test_null_texts_stay_when_every_bit_is_set(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 1)
    rows = [(d, t, None, None, None) for d, t in [(1, None), (1, None), (None, None), (None, None), (2, "same text"), (3, "same text")]]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == {(1, None): 2, (None, None): 2, (2, "same text"): 1}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = words(6, 200)
    rows = [(k, " ".join(base[:k * 9] + [f"x{k}"] + base[k * 9 + 1:]), None, None, None) for k in range(20)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.class_id for r in classes} == {0}


def test_order_matters_for_similarity():
    import numpy as np

    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.ordered_similarity(a, a, 0.8) == 1
    assert near_duplicates.ordered_similarity(a, np.r_[a[50:], a[:50]], 0.8) < 0.8
    assert near_duplicates.ordered_similarity(a, a[:85], 0.8) == 0.85


def test_repeated_passages_stay_once(spark):
    passage = [f"shared line {k} of the passage" for k in range(12)]
    rows = [(k, "\n".join([f"own {k} {j}" for j in range(6)] + passage + [f"end {k} {j}" for j in range(6)]), None, None, None) for k in (3, 1, 2)]
    rows += [(4, None, None, None, None), (5, "", None, None, None), (6, "one line", None, None, None)]
    found = {r.doc_id: r for r in lines.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    given = {r[0]: r[1] for r in rows}
    assert found[1].text == given[1] and found[1].removed_lines == 0
    for k in (2, 3):
        left = found[k].text.split("\n")
        assert found[k].removed_lines >= 6 and found[k].n_chars == len(found[k].text)
        assert [x for x in given[k].split("\n") if not x.startswith("shared")] == [x for x in left if not x.startswith("shared")]
    assert (found[4].text, found[5].text, found[6].text) == (None, "", "one line")


@pytest.mark.parametrize("n", [2, 3, 4, 5])
def test_short_passages_go_from_edge_to_edge(spark, n):
    passage = [f"shared line {k}" for k in range(n)]
    own = {k: ([f"own {k} {j}" for j in range(k % 3)], [f"end {k} {j}" for j in range(k % 4)]) for k in range(1, 13)}
    rows = [(k, "\n".join(before + passage + after), None, None, None) for k, (before, after) in own.items()]
    found = {r.doc_id: r for r in lines.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[0][1]
    for k in range(2, 13):
        assert (found[k].text, found[k].removed_lines) == ("\n".join(own[k][0] + own[k][1]), n)


def test_repeated_line_pairs_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(k, "\n".join(rng.choices(["a", "b", "c", "d", "", " "], k=rng.randint(1, 9))), None, None, None) for k in range(90)]
    rows = list({r[1]: r for r in rows}.values())
    seen, expected = {}, {}
    for doc, text, *_ in sorted(rows):
        split, gone = text.split("\n"), set()
        full = [i for i, line in enumerate(split) if line.strip()]
        for i, j in zip(full, full[1:]):
            first = seen.setdefault(tuple(split[i:j + 1]), (doc, i))
            if first[0] != doc or i - first[1] > j - i:
                gone.update(range(i, j + 1))
        expected[doc] = ("\n".join(line for i, line in enumerate(split) if i not in gone), len(gone))
    found = lines.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == expected


def test_passages_of_texts_without_an_id_stay_once(spark):
    rows = [(None, f"first line\nsecond line\nown {k}", None, None, None) for k in range(3)]
    found = lines.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.removed_lines for r in found) == [0, 2, 2]


def test_mixture_reaches_its_targets(spark):
    rows = [(k, " ".join(["w"] * (k % 90 + 1)), ["a", "b", "c", None][min(3, k % 7)], None, None) for k in range(900)] + [(1000, None, "a", None, None), (1001, " ", "z", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(documents, shard_words=5000).collect()
    sizes = Counter()
    for _, text, source, _, _ in rows:
        sizes[source] += len((text or "").split())
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source] for r in found)
    targets, taken = {r.source: r.target for r in found}, Counter()
    for r in found:
        taken[r.source] += r.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= max(50, 0.02 * t) for s, t in targets.items())
    assert sorted(found, key=str) == sorted(mixing.mix_sources(documents.repartition(5), shard_words=5000).collect(), key=str)
    texts = mixing.mixed_texts(documents, shard_words=5000)
    assert texts.columns == documents.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())


def test_mixture_holds_the_chosen_ends_of_documents(spark):
    given = {k: " " + "\n ".join(f"d{k}w{j}" for j in range(k % 50 + 30)) + " " for k in range(200)}
    documents = spark.createDataFrame([(k, text, "abc"[k % 3], None, len(text)) for k, text in given.items()], SCHEMA)
    options = {"share": 0.5, "shard_words": 1000}
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(documents, **options).collect()}
    found, firsts, lasts = Counter(), 0, 0
    for r in mixing.mixed_texts(documents, **options).collect():
        found[r.doc_id] += len(r.text.split())
        assert r.text in given[r.doc_id] and r.n_chars == len(r.text)
        if r.text != given[r.doc_id]:
            first, last = given[r.doc_id].startswith(r.text), given[r.doc_id].endswith(r.text)
            firsts, lasts = firsts + first, lasts + last
    assert {k: n for k, n in taken.items() if n} == found
    assert min(firsts, lasts) >= 5 and max(firsts, lasts) <= 2 * min(firsts, lasts)


# Addresses and numbers below are made up for the test.
PERSONAL = ("write to a.b@mail.example.org, or x@y.z_w@v.example.com; host 10.0.0.255 not 10.0.0.256 "
            "card 4111 1111 1111 1111 or 4111111111111112 call +1 (201) 555-0123 or +12")


def test_strict_personal_data_always_stays(spark):
    documents = spark.createDataFrame([(1, PERSONAL), (2, None), (3, "no data"), (4, "1" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents).collect()}
    strict = [PERSONAL[s.start:s.end] for s in found[1].spans if s.strict]
    assert strict == ["a.b@mail.example.org", "x@y.z", "_w@v.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (201) 555-0123"]
    assert not found[2].spans and not found[3].spans and not found[4].spans
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.summarise(personal_data.find_personal_data(documents)).filter("doc_id = 1").collect()] == [(3, 1, 1, 1)]


def test_added_personal_data_on_labelled_examples(spark):
    """All numbers and addresses are made up."""
    rng = random.Random(11)
    digits = lambda n: "".join(rng.choices("123456789", k=n))

    def number(valid: bool) -> str:
        while personal_data.luhn(found := "4" + digits(15)) != valid:
            pass
        return found

    kinds = [  # How often, the words before, the span, and whether it is personal data that the strict patterns miss.
        (60, "and then", lambda: number(True), False), (60, "and then", lambda: number(False), False), (12, "credit card", lambda: number(False), True),
        (12, "order no", lambda: number(False), False), (20, "as of", lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}", False),
        (12, "phone", lambda: f"0{digits(2)} {digits(3)} {digits(4)}", True), (12, "for", lambda: f"{digits(4)} {digits(4)}", False),
        (12, "from", lambda: f"jo.{digits(2)} (at) example (dot) org", True), (12, "from", lambda: ":".join(["2001"] + [digits(4)] * 7), True),
        (40, "for", lambda: f"+1 (2{digits(2)}) 555-{digits(4)}", False), (40, "for", lambda: f"a{digits(3)}@example.com", False)]
    rows, wanted = [], set()
    for times, before, span, missed in kinds:
        for _ in range(times):
            shown = span()
            if missed:
                wanted.add((len(rows), len(before) + 1, len(before) + 1 + len(shown)))
            rows.append((len(rows), f"{before} {shown} the end"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    added = {(r.doc_id, s.start, s.end) for r in found for s in r.spans if not s.strict}
    assert len(added & wanted) >= 0.9 * len(wanted) and len(added & wanted) >= 0.9 * len(added), sorted(rows[d][1] for d, *_ in added ^ wanted)


def test_email_scan_equals_the_pattern():
    rng = random.Random(7)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("ab.@_ -", k=25))
        assert personal_data.emails(text) == [m.span() for m in pattern.finditer(text)], text


def test_toxicity_on_held_out_rows(spark):
    marked = ["dreadful", "vile"]
    rows = [(k, " ".join(words(100 + k, 40) + (marked if k % 3 == 0 else []))) for k in range(240)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)], "doc_id long, toxic int")
    scorer = toxicity.fit(documents, labels, F.col("doc_id") % 4 == 2)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(documents, scorer).collect()}
    held_out = [k for k in range(240) if k % 4 == 2]
    assert sum((scores[k] >= 0.3) == (k % 3 == 0) for k in held_out) >= 0.95 * len(held_out)
    assert 0 <= scores[900] == scores[901] < 0.3


def test_labelled_text_has_no_vote_for_itself():
    import numpy as np

    vector = np.array([0, 1]), np.array([0.6, 0.8])
    scorer = toxicity.Scorer(["dread", "viles"], np.ones(2), [vector] * 3, np.array([1.0, 0.0, 0.0]), np.array([5, 6, 7]), 2)
    assert scorer.score("dread viles", 5)[1] == [6, 7] and scorer.score("dread viles", 5)[0] < 0.1
    assert scorer.score("dread viles", 6)[1] == [5, 7] and scorer.score("dread viles")[1] == [5, 6]


def test_block_max_search_is_exact():
    import numpy as np

    rng = np.random.default_rng(3)
    vectors = rng.random((700, 30)) * (rng.random((700, 30)) < 0.2)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    index = toxicity.BlockMaxIndex(vectors)
    for query in vectors[:40]:
        terms = np.flatnonzero(query)
        if len(terms):
            _, cosines = index.nearest(terms, query[terms], 9)
            assert cosines == pytest.approx(np.sort(vectors @ query)[::-1][:9], abs=1e-5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert lines.drop_repeated_passages(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert toxicity.score_documents(none, toxicity.fit(none, labels, F.lit(False))).count() == 0


def test_rare_sources_of_short_texts_come_near_their_target(spark):
    rows = [(k, "w " * 300, "big", "en", 0) for k in range(2000)] + [(5000 + k, "three short words", "rare", "en", 0) for k in range(60)] + [(9000, "one", "single", "en", 0)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), shard_words=20_000).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= max(2, 0.01 * r.target) for r in found.collect())


@pytest.mark.parametrize("address", ["0" * 5000 + ".0.0.1", "1.2.3." + "9" * 5000, "000.0.0.00255"])
def test_addresses_with_very_long_parts(address):
    found = [(span, strict) for kind, span, strict in personal_data.proposals(f"at {address} now") if kind == "ip"]
    assert found == [((3, 3 + len(address)), "9" not in address)]
