"""Corpus operators against brute-force versions, on small tables with nulls, repeated rows and clashing columns.

All texts, ids and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from glycoflow.llm import decontamination, imatch, language_id, line_dedup, packing, repeats, sharding, simhash, token_counts, token_files
from glycoflow.llm.components import components
from glycoflow.llm.tokens import TextEncoder, read_vocabulary, tokenizer_file
from glycoflow.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, items string, n_tokens string, row string, key string, score string"
ODD_TEXTS = [
    None, "", " ", "\n\n", "  a", "a  ", "a \n b", "a   b", "x<|endoftext|>y z", "a\n\n b", "a \nb", "a\n ", "é ̈b q", "\tq  w",
    "don't  stop 'll", "\x1c a \x1f b", "日本 語  x", "a​ b", "a\r \r\n b", "a\x85 \x85 b", "a" * 3000, " hello" * 3,
    "\U0001f642\U0001f642 x", "Été, Über.\nStraße", "Word,\nword. WORD", "12345 678,9",
]


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = words(3000, 1)
    return [*ODD_TEXTS, long, long, long[:4000] + words(50, 2), words(80, 3), words(80, 3), words(200, 4)]


def table(spark, texts):
    """The texts as documents, with other columns that bear names the operators use; two rows are exact copies."""
    rows = [(i, t, "en", "mine", "mine", "mine", "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name, leading_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_equals_the_library_on_whole_texts(texts, name, leading_space):
    encoder = TextEncoder(read_vocabulary(tokenizer_file(name)), leading_space)
    for _ in range(2):  # the second time from memory
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for text, part in zip(texts, parts):
            assert part.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_hold_all_ids_in_order_and_skip_stripes(spark, texts):
    path = new_work_dir(spark, "ids")
    docs = table(spark, texts)
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    place = 0
    for row, (doc_id, text) in zip(rows, sorted((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").fillna("").collect()), strict=True):
        expected = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["ids"]) == (doc_id, place, expected)
        place += len(expected)
    found = token_files.read_documents(spark, path, [3])
    assert [r["doc_id"] for r in found.collect()] == [3]
    assert "PushedFilters: [In(doc_id, [3])" in found._jdf.queryExecution().toString() or "EqualTo(doc_id,3)" in found._jdf.queryExecution().toString()
    none = new_work_dir(spark, "ids")
    token_files.write_token_files(empty(spark), none, tokenizer_file("word_bpe_49k.json"), end_id=2)


def test_hilbert_key_visits_every_point_by_single_steps():
    side = np.arange(8)
    points = np.stack([g.ravel() for g in np.meshgrid(side, side, side)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    path = points[:, np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_packing_places_every_id_once_without_gaps(spark, texts):
    docs = table(spark, texts[:-1])
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, length=512).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text in enumerate(texts[:-2]):
        own = sorted(by_doc[doc_id], key=lambda p: p["start"])
        assert sum((p["ids"] for p in own), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence, own in by_sequence.items():
        ends = [0]
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == ends[-1]
            ends.append(p["offset"] + p["length"])
        assert ends[-1] == 512 or sequence == max(by_sequence)
    assert packing.pack(empty(spark), tokenizer_file("byte_bpe_50k.json"), end_id=1).count() == 0


def test_token_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(table(spark, texts), tokenizer_file("byte_bpe_50k.json"))
    assert counted.count() == len(texts) + 1
    for row in counted.collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text
    assert token_counts.count_tokens(empty(spark), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_decontamination_against_all_windows(spark):
    long, short = words(30, 11), "only three words"
    items = [(1, long), (2, short), (3, None), (None, words(12, 12)), (1, long), (4, "")]
    part = " ".join(long.split()[5:17])
    docs = [None, "", f"{words(20, 13)} {part.upper()}, and more", "we have ONLY -- three words here", words(50, 14), long, " ".join(part.split()[:9])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = pattern.findall((text or "").lower())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add("" if item is None else str(item))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 100):  # one block, and many
        found = {r["doc_id"]: r for r in decontamination.find_contamination(table(spark, docs), bench, block_bytes=limit).collect()}
        for doc_id, text in enumerate(docs):
            w = pattern.findall((text or "").lower())
            hit, owners = set(), set()
            for size in {len(k) for k in windows}:
                for i in range(len(w) - size + 1):
                    if own := windows.get(tuple(w[i : i + size])):
                        hit.update(range(i, i + size))
                        owners |= own
            row = found[doc_id]
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(owners))
    assert {r["doc_id"] for r in decontamination.drop_contaminated(table(spark, docs), bench).collect()} == {0, 1, 4, 6}
    cut = decontamination.cut_contaminated(table(spark, docs), bench)
    assert cut.columns == table(spark, docs).columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()}[3] == "we have  here"
    assert decontamination.find_contamination(table(spark, docs), bench.limit(0)).where("n_hit > 0").count() == 0


def test_shards_balance_and_keep_equal_texts_together(spark):
    docs = [words(20 + i % 50, i) for i in range(600)] + ["the same text"] * 200 + [None, ""]
    found = sharding.shard_documents(table(spark, docs), shards=4).toPandas()
    assert len(found) == len(docs) + 1
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() / sizes.min() < 1.05
    assert (found.groupby("text_crc32")["shard"].nunique() == 1).all()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.shard_documents(empty(spark)).count() == 0


def test_a_group_larger_than_a_shard_is_divided(spark):
    found = sharding.shard_documents(table(spark, ["copy of one text"] * 900 + [words(5, i) for i in range(100)]), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() / sizes.min() < 1.1


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(spark, keep_first):
    docs = [f"{words(5, i)}\n  Terms of USE \nterms of use\n\nend {i % 2}" for i in range(6)] + [None, "", "\n", "terms of use"]
    counts = Counter(k for t in [*docs, docs[-1]] for k in line_dedup.document_keys(t))
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(table(spark, docs), 4, keep_first).collect()}
    for doc_id, text in enumerate(docs):
        lines, kept, spared = (text or "").split("\n"), [], keep_first and doc_id == 0
        for line in lines:
            shared = counts[line_dedup.line_key(line.encode())] >= 4
            if not shared or spared:
                kept.append(line)
                spared = spared and not shared
        assert (found[doc_id]["text"] or "", found[doc_id]["n_lines"], found[doc_id]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert found[6]["text"] is None
    assert line_dedup.drop_shared_lines(empty(spark)).count() == 0


@pytest.mark.parametrize("group_limit", [500, 2])
def test_repeated_strings_go_byte_by_byte(spark, monkeypatch, group_limit):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", group_limit)
    passage, line = words(60, 21), words(25, 22)
    docs = [
        None, "", "short", passage[:210], words(40, 23) + passage + words(30, 24), "é" * 30 + passage[50:] + words(9, 25), passage + passage[:200],
        "ab" * 300, *(words(45, 30 + i) + line + words(45, 60 + i) for i in range(12)), words(99, 26), words(99, 26) + "x", passage[:199],
    ]
    data = [(t or "").encode() for t in [*docs, docs[-1]]]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    found = {r["doc_id"]: r for r in repeats.drop_repeats(table(spark, docs)).collect()}
    for doc_id, text in enumerate(data[:-1]):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = True
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), int(covered.sum()), spans), doc_id
        assert bytes(row["kept"]) == np.frombuffer(text, np.uint8)[~covered].tobytes()
    assert repeats.drop_repeats(empty(spark)).count() == 0


def test_maximal_repeats_name_all_occurrences():
    groups = list(repeats.maximal_repeats([b"cba", b"cbx", b"zzz"], [b"defgh", b"defgi", b"defgh"], 6))
    assert [(right, sorted(members)) for right, members, _ in groups] == [(4, [0, 1])]


def test_fingerprints_and_groups_against_all_pairs(spark):
    base = words(400, 41).split()
    docs = [None, "", " \n", "one", "one two", "One  TWO", words(90, 42), words(90, 42)]
    for i in range(40):  # a chain of small edits
        base[i * 7] = f"edit{i}"
        docs.append(" ".join(base))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, docs)).collect()}
    prints = [simhash.text_fingerprint(t, 3) for t in docs]
    group = list(range(len(docs)))
    for _ in docs:
        group = [min(group[j] for j in range(len(docs)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(docs))]
    for i in range(len(docs)):
        assert (found[i]["fingerprint"] % (1 << 64), found[i]["component_id"]) == (prints[i], group[i])
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_posting_list_links_are_those_of_all_pairs():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 16, 400)).astype(np.uint64)
    label = np.arange(len(prints))
    for _ in prints:
        label = np.array([min(label[j] for j in range(len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))])
        if (label == label[label]).all() and len(set(label)) == len({int(x) for x in label}):
            break
    found = simhash.posting_links(prints, simhash.OPEN_BYTES.index((0, 1)))
    assert {tuple(np.flatnonzero(found == x)) for x in set(found.tolist())} == {tuple(np.flatnonzero(label == x)) for x in set(label.tolist())}


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 200), (None, 5)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 200: 200}


def test_fingerprints_tell_edited_copies_from_neighbours(spark):
    docs = [words(150, 70 + i // 2) for i in range(120)] + [None, "", "é"]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    rows = imatch.compare_with_next(frame, imatch.lexicon(frame, 0.001, 0.25)).orderBy("doc_id", ascending=False).collect()
    own = [t or "" for t in reversed(docs)]
    assert len(rows) == len(docs)
    for row, text, after in zip(rows, own, [*own[1:], own[0]]):
        changed = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and (text != after or row["near_next"] == 1)
    prints = defaultdict(set)
    for row, text in zip(rows, own):
        prints[text].add(bytes(row["fingerprint"]))
    assert all(len(p) == 1 for p in prints.values())
    different = [r for r, text, after in zip(rows, own, own[1:]) if len(text) > 100 and text != after]
    assert np.mean([r["near_edited"] > r["near_next"] for r in different]) > 0.9
    assert imatch.compare_with_next(empty(spark), np.empty(0, np.uint64)).count() == 0


def test_copies_of_a_text_count_once_for_the_lexicon(spark):
    copied = words(150, 300)
    docs = [*(words(150, 301 + i) for i in range(40)), *[copied] * 40]
    frame = table(spark, docs)
    terms = imatch.lexicon(frame)
    assert np.isin(imatch.words_of(pa.array([copied])).hash, terms).mean() > 0.7
    counts = Counter(w for t in set(docs) for w in set(t.split()))
    assert len(terms) == sum(n <= 0.25 * len(set(docs)) for n in counts.values())


def test_edits_show_in_texts_without_terms_of_the_lexicon():
    text, following = words(150, 400), words(150, 401)
    terms = np.unique(imatch.words_of(pa.array([following])).hash)
    terms = terms[~np.isin(terms, imatch.words_of(pa.array([text])).hash)]
    own, new, after = (imatch.fingerprint(pa.array([t]), terms) for t in (text, imatch.edited(text, following), following))
    assert imatch.likeness(own, new)[0] > 0.2 > imatch.likeness(own, after)[0]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs.select("doc_id", "lang", "n_chars"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_have_no_language(spark):
    model = language_id.fit(spark.createDataFrame([(1, "the cat sat", "en"), (2, "le chat dort", "fr"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r for r in language_id.identify(table(spark, [None, "", "12 -- !", "the cat", "le chat"]), model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "en", "fr"]
    assert language_id.identify(table(spark, ["a"]), language_id.fit(empty(spark))).first()["lang_pred"] == "und"
    assert language_id.identify(empty(spark), model).count() == 0


def phrases(text, known):
    """How many longest stretches found in ``known`` make up ``text``; unknown symbols count one each."""
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in known:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrase_counts_equal_a_plain_parse():
    # Made-up words over several scripts, with more letters than one byte can number.
    draw = random.Random(5)
    letters = {"one": "abcdeé", "two": "abxyzß", "many": "".join(chr(0x4E00 + i) for i in range(400))}
    write = lambda own, size: "".join(draw.choice(own + "  .") for _ in range(size))
    sampled = [(lang, write(own, 700)) for lang, own in letters.items() for _ in range(5)]
    model = language_id.model_of(sampled)
    assert len(model.letters) == len({c for _, text in sampled for c in text if c.isalpha()}) > 256
    texts = [write(own + "qж", size) for own in letters.values() for size in (1, 40, 255, 900)] + ["", None, "ж", sampled[0][1].upper()]
    rates, _ = language_id.phrase_rates(texts, model)
    spell = lambda text: "".join(chr(0x10000 + s) for s in language_id.symbols_of(text, model.letters))
    for i, lang in enumerate(model.languages):
        known = spell(" ".join(text for own, text in sampled if own == lang))
        for text, rate in zip(texts, rates[:, i]):
            symbols = spell(text or "")
            parts = [symbols[at : at + language_id.STRETCH] for at in range(0, len(symbols), language_id.STRETCH)]
            assert round(rate * len(symbols)) == sum(phrases(part, known) for part in parts)


def test_samples_come_from_anywhere_in_a_text(spark):
    # Made-up text: each document counts up, so a stretch tells where it was taken.
    text = " ".join(f"w{i:04d}" for i in range(1000))
    docs = spark.createDataFrame([(i, text, "xx") for i in range(50)], "doc_id long, text string, lang string")
    drawn = language_id.sample(docs, 40, 60)
    places = [text.index(stretch) for _, stretch in drawn]
    assert len(drawn) > 30 and all(len(stretch) == 60 for _, stretch in drawn)
    assert min(places) < 1500 and max(places) > 4500
