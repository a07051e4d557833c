"""Operators over whole corpora, against brute-force versions on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import os
import re
import string
import time
import zlib

import numpy as np
import pytest

from crashlake.llm import curve_shards, line_dedup, ngram_join, phrase_index, token_blocks, token_scan

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with shared lines, near copies, quoted passages and odd rows."""
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "ß"]

    def line(n):
        return " ".join(random.choice(words, n))

    shared = [line(15) + "." for _ in range(4)]
    out = [None, "", "\n\n", "short", line(4), line(4)]
    base = [line(60) for _ in range(12)]
    for text in base:
        out += [text, text]
        for _ in range(int(random.integers(1, 5))):
            parts = text.split()
            parts[int(random.integers(len(parts)))] = "changed"
            out.append(" ".join(parts))
    out += [f"{line(30)}\n  {shared[i % 4].upper() if i % 3 else shared[i % 4]}\t\n{line(9)}" for i in range(40)]
    return out


def documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def test_shared_lines_stay_in_the_last_document(spark, texts):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    dropped = 0
    for row in line_dedup.drop_shared_lines(documents(spark, texts)).collect():
        i = row.doc_id // 3
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += row.n_dropped
    assert dropped > 0
    assert line_dedup.drop_shared_lines(documents(spark, texts[:0])).count() == 0


def test_classes_of_similar_texts_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group, partners = list(range(len(texts))), [set() for _ in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            # A different text counts once, a copy each time.
            same = texts[a].lower().split() == texts[b].lower().split()
            partners[a].add(b if same else texts[b])
            partners[b].add(a if same else texts[a])
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id // 3: r for r in ngram_join.similar_texts(documents(spark, texts)).collect()}
    assert [found[i].class_id // 3 for i in range(len(texts))] == group
    assert all((found[i].n_links > 0) == (group.count(group[i]) > 1) for i in range(len(texts)))
    assert [found[i].n_links for i in range(len(texts))] == [len(p) for p in partners]


def test_similar_texts_of_a_template_find_each_other(spark, monkeypatch):
    # Invented texts with a shared passage: only a text and its longer version reach the threshold.
    monkeypatch.setattr(ngram_join, "BLOCK", 100)
    random = np.random.default_rng(11)
    shared = " ".join(f"s{i}" for i in range(200))
    endings = [" ".join(f"e{x}" for x in random.integers(0, 10**6, 28)) for _ in range(600)]
    filled = [f"{shared} {e}" for e in endings]
    pairs = {540 + i: 600 + i for i in range(60)}
    filled += [" ".join([filled[i], *(f"more{i}x{k}" for k in range(50))]) for i in pairs]
    found = {r.doc_id // 3: r.class_id // 3 for r in ngram_join.similar_texts(documents(spark, filled)).collect()}
    assert found == {i: i for i in range(600)} | {b: a for a, b in pairs.items()}


def test_passages_equal_a_search_of_all_windows(spark, texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall((text or "").translate(LOWER))

    quoted = [t.split() for t in texts if t and len(t) > 200]
    items = [None, "", "short", "never seen anywhere", *(" ".join(q[5:25]) for q in quoted[::9]), "w1 w2 " + " ".join(quoted[3][:12])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = collections.defaultdict(set)
    for i, item in enumerate(items):
        w = words(item)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    total = 0
    for row in phrase_index.find_passages(documents(spark, texts), table).collect():
        w = words(texts[row.doc_id // 3])
        found, hit = set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    found |= owners
                    hit.update(range(k, k + len(window)))
        assert row.n_words == len(w)
        assert {p.item_id for p in row.passages} == found
        assert {x for p in row.passages for x in p.places} == hit
        total += len(found)
    assert total > 5


def test_nearby_words_equal_a_search_of_all_stretches(spark):
    random = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [None, "", "w1 w2", "w3 w3 w4", *(" ".join(random.choice(vocabulary, 14)) for _ in range(6))]
    docs = [None, "", "w2", "W2, w1", "w3 w9 w4", " ".join(random.choice(vocabulary, 400))]
    for item in items[4:]:
        own = item.split()
        for gap in (0, 3, 9):  # the item's words out of order, with others between them
            mixed = [*random.permutation(own[:10]), *random.choice(vocabulary, gap)]
            docs.append(" ".join([*random.choice(vocabulary, 21), *random.permutation(mixed), *own[10:]]))
    expected = {}
    for d, text in enumerate(docs):
        w = (text or "").lower().replace(",", "").split()
        for i, item in enumerate(items):
            own = (item or "").split()
            windows = [set(own[k : k + 10]) for k in range(max(1, len(own) - 9) if own else 0)]
            places = [[s for s in range(len(w)) if x <= set(w[s : s + 15])] for x in windows]
            if any(places):
                expected[d, i] = (min(p[0] for p in places if p), sum(map(bool, places)))
    tables = [spark.createDataFrame(list(enumerate(x)), f"{k} long, text string") for k, x in (("doc_id", docs), ("item_id", items))]
    found = phrase_index.find_nearby(*tables).collect()
    assert {(r.doc_id, r.item_id): (r.begin, r.n_windows) for r in found} == expected
    assert len(found) == len(expected) > 10
    assert phrase_index.find_nearby(tables[0].limit(0), tables[1]).count() == 0


@pytest.mark.parametrize("axes,bits", [(1, 4), (2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    order = curve_shards.hilbert_index(cells, bits)
    assert sorted(order) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 3, 103])
def test_shards_differ_by_one_row_at_most(spark, n):
    rows = [(i, None if i % 9 == 0 else f"s{i % 5}", None if i % 7 == 0 else i * i % 50) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    slots = collections.defaultdict(list)
    for row in curve_shards.shard_by_curve(table, ["source", "size"], "doc_id", 10).collect():
        slots[row.shard].append(row.slot)
    sizes = [len(slots[s]) for s in range(10)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
def test_packed_blocks_give_back_their_ids(n):
    random = np.random.default_rng(n)
    for top in (1, 2, 300, 1 << 32):
        ids = random.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        ids[::50] = 2**32 - 1
        blocks, index = token_blocks.pack(ids, 7)
        assert (token_blocks.unpack(blocks, index) == ids).all()


def test_token_files_hold_every_document_in_order(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    found = token_blocks.read_ids(token_blocks.write_ids(documents(spark, texts), path, end_id=1))
    start = 0
    for row, text in zip(found.orderBy("key").collect(), texts, strict=True):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_documents_across_blocks_of_flat_files(spark, scratch):
    ids = np.random.default_rng(1).integers(0, 9, 1000)
    contents = {"a": ids, "b": [3, 3, 3], "c": [], "d": [1]}
    for name, values in contents.items():
        np.array(values, "<u2").tofile(scratch / name)
    files = spark.read.format("binaryFile").load(str(scratch)).select("path", "length")
    found = collections.defaultdict(list)
    for row in token_scan.document_tokens(files, end_id=3, block_ids=7).orderBy("path", "doc_no").collect():
        found[row.path[-1]].append((row.doc_no, row.start, row.n_tokens))
    for name, values in contents.items():
        ends = [i for i, x in enumerate(values) if x == 3]
        if len(values) and values[-1] != 3:
            ends.append(len(values))
        starts = [0, *(e + 1 for e in ends)]
        assert found[name] == [(k, starts[k], e - starts[k]) for k, e in enumerate(ends)]


def test_a_text_of_many_shared_lines_takes_time_in_proportion(spark):
    lines = [f"This line number {i:06d} stands in every one of the documents." for i in range(30_000)]
    rows = [(i, "\n".join([f"own {i}", *lines])) for i in range(5)]
    start = time.monotonic()
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert time.monotonic() - start < 60
    assert {i: (r.n_dropped, r.text) for i, r in found.items() if i < 4} == {i: (30_000, f"own {i}") for i in range(4)}
    assert found[4].n_dropped == 0 and found[4].text == rows[4][1]
