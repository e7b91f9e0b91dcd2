"""Operators on the words of whole texts, against plain Python."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from wlmlens.llm import byte_runs, collocations, spelling

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ASCII = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_runs_of_bytes_never_cross_rows():
    texts = ["ab cd", None, "", "cd", "é", " x" * 50]
    found = []
    for row, data, rows in byte_runs.text_slices(pa.array(["skip", *texts])[1:], most=8):
        starts, ends = byte_runs.find_runs(data != 32, rows)
        owner = row + np.searchsorted(rows, starts, side="right") - 1
        codes = byte_runs.hash_runs(data, starts, ends)
        found += zip(owner.tolist(), byte_runs.run_texts(data, starts, ends).to_pylist(), codes.tolist())
    assert [f[:2] for f in found] == [(k, w) for k, t in enumerate(texts) for w in (t or "").split()]
    assert len({f[2] for f in found}) == len({f[1] for f in found})


def brute_words(rows, drop):
    n = Counter()
    for doc_id, text in rows:
        for word in LETTERS.findall(text or ""):
            word = word.translate(ASCII)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            n[word[: h % len(word)] + word[h % len(word) + 1 :] if h % drop == 0 else word] += 1
    return {w: k for w, k in n.items() if len(w) >= 6}


def brute_forms(n):
    near = {w: [v for v in n if spelling.one_edit_apart(w.encode("latin-1"), v.encode("latin-1"))] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


def test_one_edit():
    cases = [("abc", "abd", 1), ("abc", "ab", 1), ("bc", "abc", 1), ("abc", "abc", 0), ("abc", "acb", 0), ("abc", "a", 0), ("aab", "ab", 1)]
    for a, b, near in cases:
        assert spelling.one_edit_apart(a.encode(), b.encode()) == spelling.one_edit_apart(b.encode(), a.encode()) == bool(near)


@pytest.mark.parametrize("tile, block", [(4096, 1024), (24, 8)])  # the small ones split nearly all blocks
def test_spelling_forms_match_all_pairs(spark, monkeypatch, tile, block):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(3)
    n = {}
    for _ in range(60):
        word = "".join(rng.choices("abeé", k=rng.randint(6, 9)))
        for _ in range(8):
            n[word] = 5 ** rng.randint(1, 6) + rng.randint(0, 1)
            k = rng.randrange(len(word))
            word = (word[:k] + rng.choice(["", "a", "b", "é"]) + word[k + rng.randint(0, 1) :]).ljust(6, "a")
    n["x" * 90], n["x" * 91] = 5, 100
    words = spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)
    rows = spelling.group_spellings(words).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == brute_forms(n) and len(rows) == len(n)
    assert spelling.group_spellings(words.where("false")).count() == 0


def brute_collocations(rows, least, top):
    f, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII)):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            f.update((lang or "und", *w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang in total:
        scored = []
        for p, a in f.items():
            if p[0] != lang or len(p) < 3 or a < least:
                continue
            if any(b >= a and len(q) > len(p) and q[0] == lang and " ".join(p[1:]) in [" ".join(q[i : i + len(p) - 1]) for i in range(1, len(q))]
                   for q, b in f.items() if b >= least):
                continue
            cuts = [(f[p[: k + 1]], f[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(p[1:]).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_collocations_match_a_count_of_all_phrases(spark):
    rng = random.Random(6)
    texts = []
    for k in range(120):
        words = [rng.choice(["a", "b", "Of", "the", "é", "ž9", "c,", "d\n", "x"]) for _ in range(rng.randint(0, 40))]
        texts.append((rng.choice(["en", "de", None]), "\t".join(words) if k % 9 == 0 else " ".join(words) + " in the long run of it" * (k % 3)))
    texts += [("en", None), ("en", ""), ("fr", "seul")]
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(3)
    want = brute_collocations(texts, 6, 40)
    assert sorted(tuple(r) for r in collocations.collocations(docs, least=6, top=40).collect()) == want
    # beyond the bound of the trie every phrase is counted
    assert sorted(tuple(r) for r in collocations.collocations(docs, least=6, top=40, most=10).collect()) == want
    assert collocations.collocations(docs.where("false")).count() == 0


def test_trie_knows_its_phrases():
    rng = np.random.default_rng(2)
    trie, known = collocations.Trie(300), {(int(w),): int(w) for w in range(1, 301)}
    for size in range(2, 5):
        last = [p for p in known if len(p) == size - 1]
        new = sorted({(*last[rng.integers(len(last))], int(rng.integers(1, 301))) for _ in range(3000)})
        states = trie.add(np.array([known[p[:-1]] for p in new]), np.array([p[-1] for p in new]))
        known.update(zip(new, states.tolist()))
    assert len(set(known.values())) == len(known)
    for size in range(2, 5):
        tries = [tuple(rng.integers(0, 301, size).tolist()) for _ in range(2000)] + [p for p in known if len(p) == size]
        state = np.array([p[0] for p in tries])
        for k in range(1, size):
            state = trie.step(state, np.array([p[k] for p in tries]))
        assert state.tolist() == [known.get(p, 0) for p in tries]
