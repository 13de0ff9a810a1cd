"""Repeated passages, spelling variants and collocations against brute-force versions."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dairyspec.llm import phrases, spelling, suffixes


def _without_repeats(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (window := data[i:i + length]) in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return out


def _passages(seed=3):
    """Texts made up for the test, with shared passages, near copies and runs of one letter."""
    rng = random.Random(seed)
    words = ["ab", "cé", "dd", "efg", "h"]
    shared = ["".join(rng.choice(words) for _ in range(n)) for n in (20, 25, 60, 200)]
    texts = [None, "", "short", "z" * 300, "yz" * 150, "z" * 120]
    for _ in range(120):
        texts.append("".join(rng.choice(["".join(rng.choice("abcdefgh ") for _ in range(40)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))))
    return list(enumerate(texts + texts[10:20]))


def _found(docs, length):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeats(docs, length).collect())


@pytest.mark.parametrize("length", [30, 100])
def test_repeated_passages(documents, length):
    rows = _passages()
    assert _found(documents(rows), length) == _without_repeats(rows, length)


def test_repeated_passages_with_small_parts_and_hot_anchors(documents, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP_ROWS", 5)
    rows = _passages()
    assert _found(documents(rows), 40) == _without_repeats(rows, 40)


def test_long_texts_are_cut_without_a_seam(monkeypatch):
    monkeypatch.setattr(suffixes, "BYTES_AT_ONCE", 150)
    data = np.frombuffer(" ".join(f"w{i % 37}" for i in range(300)).encode(), dtype=np.uint8)
    parts = [suffixes._local_runs([(1, o, data[o:o + 150 + 39])], 40) for o in range(0, len(data) - 39, 150)]
    covered = sorted(s + i for part in parts for s, n in zip(part["start"].to_pylist(), part["windows"].to_pylist(), strict=True) for i in range(n))
    assert covered == list(range(len(data) - 39))


def test_suffixes_are_sorted_even_if_hashes_clash(monkeypatch):
    data = np.frombuffer(b"banana bandana " * 20, dtype=np.uint8)
    places = np.arange(200)
    groups = places // 50
    for weak in (False, True):
        if weak:
            monkeypatch.setattr(suffixes, "LETTERS", np.ones(256, dtype=np.uint64))
        order = suffixes.sort_suffixes(data, suffixes.PrefixHashes(data), places, groups, 30)
        order, equal = suffixes._checked(data, order, groups, 30)
        expected = [p for g in range(4) for p in sorted(range(g * 50, g * 50 + 50), key=lambda p: data[p:p + 30].tobytes())]
        assert order.tolist() == expected
        texts = [data[p:p + 30].tobytes() for p in expected]
        assert equal.tolist() == [i % 50 > 0 and texts[i] == texts[i - 1] for i in range(200)]


def test_repeated_passages_of_odd_rows(documents, odd_rows):
    found = _found(documents([r for r in odd_rows if r[0] is not None] + [(200, "same id " * 40), (200, "same id " * 40)]), 100)
    assert len(found) == 12 and sorted(r[2] for r in found if r[0] == 200)[1] == 320
    assert suffixes.remove_repeats(documents([])).collect() == []
    assert suffixes.remove_repeats(documents(odd_rows)).count() == len(odd_rows)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected_variants(counts):
    forms, near = {}, defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if _one_edit(a, b)]
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        forms[a] = best if best and counts[best] >= 2 * counts[a] else None
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, len(near[word]), counts[forms[word]] if forms[word] else None))
    return out


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(400)} | {"x" * 40, "x" * 41, "x" * 20 + "y" + "x" * 20, "lonely"}
    counts = {w: rng.choice([3, 5, 9, 30, 100, 1000]) for w in words}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == _expected_variants(counts)


def test_words_of_documents(documents, odd_rows):
    rows = [(i, f"Weather wéather {'BÄR' * 3}s3weather×there it's") for i in range(300)] + odd_rows
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if check % 97 else run[:check % len(run)] + run[check % len(run) + 1:]] += 1
    found = spelling.word_counts(spelling.noisy_words(documents(rows))).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_variants(spelling.word_counts(spelling.noisy_words(documents([])))).collect() == []


def _expected_phrases(rows, top, least):
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), a, f[p[:cut]], f[p[cut:]]))
        out |= {(lang, i + 1, p.decode(), a, left, right, sizes[lang], -s) for i, (s, _, p, a, left, right) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize("top", [1, 7, 500])
def test_collocations(spark, top):
    rng = random.Random(top)
    words = [f"w{i}" for i in range(12)] + ["É", "B"]
    fixed = ["new york city hall", "as well as", "red Wine", "on the other hand"]
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice([*fixed, *words, *words[:3] * 4]) + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " . "), (None, "w1 " * 500)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a int, w1 string")
    assert {tuple(r) for r in phrases.best_phrases(docs, top, 5).collect()} == _expected_phrases(rows, top, 5)
    assert phrases.best_phrases(docs.limit(0)).collect() == []
