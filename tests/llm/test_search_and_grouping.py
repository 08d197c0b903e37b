"""Search, spelling variants and MinHash groups against brute-force versions. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from glycoflow.llm import minhash, search, spelling
from glycoflow.session import new_work_dir

SCHEMA = "doc_id long, text string, row string, node string, bands string, word string, n string, component string, score string"
ASCII_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
ODD = [None, "", " \n\t ", "one", "One TWO", "!!! --- ???", "日本語 の 本 を 読む 人", "é" * 50]


def table(spark, rows):
    """Documents with further columns that bear names the operators use themselves."""
    return spark.createDataFrame([(i, t, *["mine"] * 7) for i, t in rows], SCHEMA)


def sentence(rng, vocabulary, n):
    return " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))


def ranked(docs, items, k):
    """Score every document for every item, term by term."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(d, Counter(w.translate(ASCII_LOWER) for w in term.findall(t or ""))) for d, t in docs]
    bags = [(d, bag, sum(bag.values())) for d, bag in bags if bag]
    words, df = sum(n for *_, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    result = []
    for item, text in items:
        scores = []
        for d, bag, n in bags:
            norm = 75 + 25 * n * len(bags) // words
            own = (t.translate(ASCII_LOWER) for t in term.findall(text or ""))
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * norm)) for t in own if t in bag)
            if score > 0:
                scores.append((-score, d is None, d or 0))
        result += [(item, i + 1, None if none else d, -s) for i, (s, none, d) in enumerate(sorted(scores)[:k])]
    return sorted(result, key=str)


@pytest.mark.parametrize("shard_documents, query_bytes", [(1 << 15, 1 << 20), (70, 100)])
def test_search_finds_the_best_documents(spark, monkeypatch, shard_documents, query_bytes):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(400)]
    docs = [(i, sentence(rng, vocabulary, rng.choice([5, 40, 400]))) for i in range(500)]
    docs += [(1000 + i, t) for i, t in enumerate(ODD)] + [(2000 + i, docs[7][1]) for i in range(30)] + [(None, docs[8][1].upper())]
    items = [(i, sentence(rng, vocabulary, 12)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, ""), (23, "notthere"), (24, "ONE one é" + "é" * 49)]
    index = search.build_index(table(spark, docs), new_work_dir(spark, "index"))
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = sorted(((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in search.search(index, queries, k=9).collect()), key=str)
    assert found == ranked(docs, items, 9)


def test_search_of_or_for_nothing_is_empty(spark):
    none = search.build_index(table(spark, []), new_work_dir(spark, "index"))
    queries = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert search.search(none, queries).count() == 0
    some = search.build_index(table(spark, [(1, "a word")]), new_work_dir(spark, "index"))
    assert search.search(some, queries.where("item_id > 1")).count() == 0


def test_rare_blocks_are_skipped_without_decompression(spark, monkeypatch):
    """A common word adds too little to matter once the documents with the rare one are known."""
    docs = [(i, "common " * (1 + i % 3) + ("rare " * 5 if i % 97 == 0 else f"filler{i}")) for i in range(3000)]
    rows = [r.asDict() for r in search.build_index(table(spark, docs).coalesce(1), new_work_dir(spark, "index")).collect()]
    lists = {r["term"]: search.PostingList(r["postings"], r["blocks"], r["documents"], r["frequencies"]) for r in rows if r["term"] is not None}
    common = max(lists, key=lambda t: lists[t].postings)
    rare = next(t for t in lists if lists[t].postings == 31)
    import numpy as np

    length = np.array(next(r["lengths"] for r in rows if r["term"] is None))
    opened = []
    read = search.PostingList.read
    monkeypatch.setattr(search.PostingList, "read", lambda self, blocks: opened.append((self.postings, len(blocks))) or read(self, blocks))
    scoring = search.Scoring(len(length), int(length.sum()))
    found, _ = search.search_shard([(rare, 4000), (common, 1)], lists, length, np.arange(len(length)), scoring, 1)
    assert len(found) == 1 and (31, 1) in opened
    assert sum(n for postings, n in opened if postings == 3000) < len(lists[common].heads)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("least", [1, 2, 6])
def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch, least):
    monkeypatch.setattr(spelling, "FREQUENT", 5)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(least, 9))): rng.randint(1, 3000) for _ in range(700)}
    near = {w: [x for x in words if one_edit(w, x) and len(w) > 1 and len(x) > 1] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    table = spark.createDataFrame([*words.items(), (None, 7)], "word string, n long")
    found = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_word_counts_take_a_letter_from_some_words(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["Étrange", "straße", "letters", "WORDS", "x÷yzabc", "abcdef1ghijkl"], k=60))) for i in range(40)]
    docs += [(100 + i, t) for i, t in enumerate(ODD)] + [(None, "letters letters")]
    expected = Counter()
    for d, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(ASCII_LOWER)
            h = zlib.crc32(f"{'' if d is None else d}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 7 == 0 else word] += 1
    found = {r["word"]: r["n"] for r in spelling.word_counts(table(spark, docs), 6, 2, noise=7).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 2}


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spelling.word_counts(table(spark, [(1, None)]))).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 4096)  # groups span several blocks
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([7, 60, 150]))
        for _ in range(25):  # copies with a few words changed; many pairs lie close to the limit
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), *ODD, *ODD]
    ids = [None if i % 50 == 49 else 10_000 - i for i in range(len(texts))]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    members = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(ids[i])
    least = {g: min((i for i in own if i is not None), default=None) for g, own in members.items()}
    expected = Counter((ids[i], len(sets[i]), least[group[i]]) for i in range(len(texts)))
    found = minhash.near_duplicates(table(spark, zip(ids, texts)), percent=85)
    rows = found.collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows) == expected
    assert {r[c] for r in rows for c in ("row", "node", "bands", "component")} == {"mine"}


def test_near_duplicates_of_an_empty_table(spark):
    assert minhash.near_duplicates(table(spark, [])).count() == 0
