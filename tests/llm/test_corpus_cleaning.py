"""Quality rules, line deduplication, near-duplicates and decontamination against plain versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict
from textwrap import wrap

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelroute.llm import decontamination, line_dedup, quality_rules, simhash
from reelroute.llm.components import components
from reelroute.llm.cuckoo import CuckooFilter
from reelroute.sources.files import read_table
from tests.llm import odd

SPACES = " \t\n\r\v\f"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _measures(text: str) -> tuple[int, ...]:
    words, seen, again = _words(text), set(), 0
    for line in text.split("\n"):
        if _words(line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_quality_measures(spark, sf0001):
    for docs in (odd.documents(spark), read_table(spark, sf0001, "documents")):
        for row in quality_rules.with_quality(docs).collect():
            assert tuple(row[name] for name in quality_rules.MEASURES) == _measures(row.text or "")
        assert quality_rules.with_quality(docs.limit(0)).count() == 0


def test_quality_agrees_with_labels(spark, sf001):
    docs = quality_rules.with_quality(read_table(spark, sf001, "documents"))
    rows = docs.join(read_table(spark, sf001, "labels"), "doc_id").filter("n_words >= 50").collect()
    assert np.mean([row.kept == (row.quality == 1) for row in rows]) > 0.98
    assert all(len(row.cleaned) > 0.6 * len(row.text) for row in rows if row.kept)


def test_first_copy_of_a_repeated_line_stays():
    own = [" ".join(f"word{12 * i + k}" for k in range(12)) + "." for i in range(8)]
    refrain = "And all the bells of the harbour rang for the boats that came home."
    row = quality_rules.judge(pa.array(["\n".join([*own[:3], refrain, *own[3:6], refrain, *own[6:]])])).to_pylist()[0]
    assert row["kept"] and row["n_repeat_words"] >= 26
    assert row["cleaned"].split("\n") == [*own[:3], refrain, *own[3:]]


def test_line_breaks_do_not_decide_over_prose():
    rng = np.random.default_rng(5)
    sentence = lambda n: " ".join("".join(rng.choice(list("aeinorst"), rng.integers(1, 11))) for _ in range(n)).capitalize() + "."
    prose = " ".join(sentence(n) for n in rng.integers(4, 30, 60))
    verse = "\n".join(sentence(7).strip(".") for _ in range(24))
    # made-up recipe
    recipe = "\n".join(f"{sentence(4).strip('.')}, then put the cookies aside for {n} minutes." for n in range(20))
    told = [prose, *("\n".join(wrap(prose, width)) for width in (50, 60, 72)), verse, f"Baking\n{recipe}"]
    for text, row in zip(told, quality_rules.judge(pa.array(told)).to_pylist(), strict=True):
        assert row["kept"] and row["cleaned"] == text
    menu = "Home\nAbout us\nLatest news\nContact\nWe use cookies.\n\n"
    assert quality_rules.judge(pa.array([menu + prose])).to_pylist()[0]["cleaned"].strip() == prose


def _without_repeated_lines(rows: list[tuple[int | None, str]]) -> list[tuple]:
    key = lambda line: _lower(line.strip(SPACES))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in text.split("\n"):
            holders[key(line)] |= {doc} - {None}
    goes = lambda doc, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and doc != max(holders[key(line)])
    out = []
    for doc, text in rows:
        lines = text.split("\n")
        left = [line for line in lines if not goes(doc, line)]
        out.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    return out


def _dedup(docs, index) -> list[tuple]:
    done = line_dedup.drop_repeated_lines(docs, index).select("doc_id", "text", "n_lines", "n_dropped")
    return sorted(map(tuple, done.collect()), key=str)


def _rows(docs) -> list[tuple[int | None, str]]:
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def test_line_dedup_and_its_reversal(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").unionByName(
        odd.documents(spark).selectExpr("doc_id + 100000 as doc_id", "text")
    )
    index = line_dedup.index_lines(docs)
    assert _dedup(docs, index) == sorted(_without_repeated_lines(_rows(docs)), key=str)
    grown = line_dedup.insert_documents(line_dedup.index_lines(docs.filter("doc_id % 2 = 0")), docs.filter("doc_id % 2 = 1"))
    numbered = docs.filter("doc_id is not null")
    assert _dedup(numbered, grown) == sorted(_without_repeated_lines(_rows(numbered)), key=str)
    left = docs.filter("doc_id % 3 != 0")
    shrunk = line_dedup.delete_documents(index, docs.filter("doc_id % 3 = 0"))
    assert _dedup(left, shrunk) == sorted(_without_repeated_lines(_rows(left)), key=str)
    empty = docs.limit(0)
    assert _dedup(empty, line_dedup.index_lines(empty)) == []


def test_filters_grow_with_the_index(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MIN_SHARDS", 4)
    lines = lambda begin, end: "\n".join(f"A line that many documents hold, number {i}." for i in range(begin, end))
    docs = lambda ids, begin, end: spark.createDataFrame([(i, lines(begin, end)) for i in ids], "doc_id long, text string")
    index = line_dedup.index_lines(docs(range(3), 0, 8))
    grown = line_dedup.insert_documents(index, docs(range(10, 13), 8, 3000))
    assert grown.filters.where(F.substring("filter", 1, 1) == F.lit(b"\x01")).isEmpty()
    own = docs([1, 2], 0, 8).unionByName(docs([11, 12], 8, 3000))
    assert [row.n_dropped for row in line_dedup.drop_repeated_lines(own, grown).orderBy("doc_id").collect()] == [8, 0, 2992, 0]


@settings(max_examples=30, deadline=None)
@given(seed=st.integers(0, 10**6), n=st.integers(0, 400))
def test_cuckoo_filter(seed, n):
    high, low = np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, (2, n + 500), np.int64)
    own = CuckooFilter.sized(n)
    own.insert(high[:n], low[:n])
    own = CuckooFilter.loaded(own.dumped())
    assert own.may_hold(high[:n], low[:n]).all() and not own.full
    assert own.may_hold(high[n:], low[n:]).mean() < 0.05
    own.delete(high[:n], low[:n])
    assert not own.buckets.any()


def _groups(prints: dict, distance: int) -> dict:
    """The smallest key reachable from each, by comparing all pairs."""
    parent = {key: key for key in prints}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                one, other = sorted((root(a), root(b)))
                parent[other] = one
    return {key: root(key) for key in keys}


def test_near_duplicates(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").unionByName(
        odd.documents(spark).filter("doc_id is not null").distinct().selectExpr("doc_id + 1000 as doc_id", "text")
    )
    prints = {}
    for doc, text in _rows(docs):
        words = _words(_lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    got = {row.doc_id: row for row in simhash.near_duplicates(docs, 3, 2).collect()}
    assert {doc: row.fingerprint for doc, row in got.items()} == {doc: f"{own:016x}" for doc, own in prints.items()}
    groups = _groups(prints, 2)
    assert {doc: row.component_id for doc, row in got.items()} == groups
    kept = {row.doc_id for row in simhash.drop_near_duplicates(docs, 3, 2).collect()}
    assert kept == set(groups.values())
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_crowded_fingerprints(spark):
    rng = np.random.default_rng(5)
    prints = set()
    for centre in (int(x) for x in rng.integers(0, 2**62, 3)):
        for _ in range(150):
            near = centre
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                near ^= 1 << int(bit)
            prints.add(near)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    found = {row.node: row.component for row in components(simhash.close_links(table, 2)).collect()}
    assert {p: found.get(p, p) for p in signed} == _groups(signed, 2)


letters = st.text(alphabet="abc", min_size=1, max_size=12)


@settings(max_examples=200, deadline=None)
@given(item=letters, text=st.text(alphabet="abc", max_size=20))
def test_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(row[j] + (letter != other), row[j + 1] + 1, new[-1] + 1))
        row = new
    assert decontamination.fewest_edits(item, text) == min(row)


def test_leaks_with_and_without_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly box the hexed jars."
    texts = {
        1: f"Before. {item} After.",
        2: "x " + item.upper().replace(" ", "\n"),
        3: "y " + item.replace("brown", "brwn").replace("seven", "sevem").replace("jars", "jags"),
        4: item[:40],
        5: "Nothing of the kind is said here about any fox or dog.",
        6: None,
    }
    docs = spark.createDataFrame([(doc, text, "x") for doc, text in texts.items()], "doc_id long, text string, edits string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "fox"), (None, item)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.edits for row in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1): 0, (2, 1): 0, (3, 1): 3} | {(doc, 3): 0 for doc in (1, 2, 3, 4, 5)}
    assert {row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()} == {6}
    assert {row.doc_id for row in decontamination.drop_contaminated(docs, items.filter("text != 'fox'")).collect()} == {4, 5, 6}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(texts)
    assert pa.array([""]).equals(decontamination.plain(pa.array(["  -- "])))


def _leaks(text: str, items: tuple[tuple[int, str], ...]) -> dict[int, int]:
    """The items in a text, by comparing each with all of it."""
    edits = {number: decontamination.fewest_edits(item, text) for number, item in items}
    return {number: edits[number] for number, item in items if edits[number] <= decontamination.allowed_edits(item)}


def test_search_finds_what_comparing_all_finds():
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["sea", "wind", "boats", "harbour", "of", "a", "night"]) for _ in range(n))
    opening = "which of the following statements about the sea is right "
    items = tuple((i, (opening if i % 2 else "") + some(rng.randint(6, 20))) for i in range(80))
    for _ in range(60):
        letters = list(f"{some(5)} {rng.choice(items)[1]} {some(5)} {rng.choice(items)[1]} {opening}")
        for _ in range(rng.randint(0, 12)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "sx"])
        text = "".join(letters)
        assert decontamination.leaks(text, items) == _leaks(text, items)


def test_common_openings_cost_nothing():
    opening = "which of the following statements about the history of the harbour is right "
    items = tuple((i, f"{opening}number {i * 7919} of the list or number {i * 104729} of it as the book has it") for i in range(8000))
    decontamination.leaks("", items)
    begun = time.perf_counter()
    assert decontamination.leaks(f"before {opening} nothing of the kind", items) == {}
    assert time.perf_counter() - begun < 0.5


def test_short_items_and_items_without_number(spark):
    texts = {1: "Who wrote Emma? Austen.", 2: "Who wrote Emmanuel?", 3: "他问光合作用是什么，没人回答。", 4: "Who wrot Emma?", 5: "A whole sentence that has no number."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [(1, "who wrote Emma?"), (2, "光合作用是什么？"), (None, "A whole sentence that has no number."), (3, "?!")]
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(row) for row in decontamination.find_leaks(docs, items).collect()} == {(1, 1, 0), (3, 2, 0)}
    assert {row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()} == {2, 4}
