"""Benchmark leaks, licences, URLs and languages against brute-force versions and held-out text."""

import hashlib
import random
import re
import time

import pytest

from dairyspec.llm.decontaminate import benchmark_phrases, contamination, find_phrases
from dairyspec.llm.language import identify_languages, learn_languages
from dairyspec.llm.license_rules import license_rules
from dairyspec.llm.licenses import find_licenses, license_report
from dairyspec.llm.url_filter import judge_urls


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _contamination(docs, items, length=10):
    windows = [(item, tuple(w[i:i + length])) for item, text in items for w in [_words(text)] if w
               for i in range(max(1, len(w) - length + 1))]
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
        yield doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination(spark, documents):
    draw = random.Random(3)
    word = lambda: f"w{min(draw.randrange(60), draw.randrange(60))}"  # words repeat, so windows overlap
    items = [(i, " ".join(word() for _ in range(draw.choice([1, 2, 9, 10, 11, 25])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "--"), (33, items[0][1]), (33, items[0][1]), (None, "no item id"), (34, "É é, W1's")]
    docs = []
    for i in range(60):
        text = [word() for _ in range(draw.randrange(80))]
        for _ in range(draw.randrange(3)):
            quoted = (draw.choice(items)[1] or "").split()
            start = draw.randrange(len(quoted) + 1)
            at = draw.randrange(len(text) + 1)
            text[at:at] = quoted[start:start + draw.choice([5, 10, 14])]
        docs.append((i, draw.choice([" ", ", ", "\n"]).join(text).title()))
    docs += [(100, None), (101, ""), (102, "é é w1 s"), (103, "É é w1 s"), (104, items[3][1] * 1)]
    found = contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r)[:6] for r in found} == set(_contamination(docs, [i for i in items if i[0] is not None]))
    assert sum(r.contaminated for r in found) > 20


def test_proximity_matches(spark, documents):
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string")
    docs = documents([(1, "x alpha beta gamma delta epsilon"), (2, "alpha beta gamma and delta epsilon"),
                      (3, "alpha gamma beta delta epsilon"), (4, "alpha beta one two three four gamma delta epsilon")])
    found = find_phrases(docs, benchmark_phrases(items, 5), slop=2).collect()
    assert {(r.doc_id, r.exact) for r in found if r.exact} == {(1, True)}
    assert {r.doc_id for r in found if not r.exact} >= {2, 3}
    assert 4 not in {r.doc_id for r in found}


def test_contamination_of_odd_rows(spark, documents, odd_rows):
    items = spark.createDataFrame([(1, "word " * 12), (2, None)], "item_id long, text string")
    found = contamination(documents(odd_rows), items).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: r.n_hit for r in found if r.contaminated} == {6: 30_000}
    assert contamination(documents([]), items).collect() == []
    assert not any(r.contaminated for r in contamination(documents(odd_rows), items.limit(0)).collect())


BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _base_places(text):
    words = _words(text)
    return [(i, label) for phrase, label in BASE.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]


def test_licenses(documents, odd_rows):
    draw = random.Random(8)
    parts = ["Under the MIT License", "apache license, version 2", "CC-BY-NC", "cc by", "nc", "under the", "mit", "license", "é", "word"]
    docs = [(i, draw.choice([" ", "\n", "; "]).join(draw.choice(parts) for _ in range(draw.randrange(25)))) for i in range(150)]
    rows = docs + [(1000 + (i or 0), text) for i, text in odd_rows]
    found = license_report(documents(rows)).collect()
    expected = [(i, len(_words(text)), len(p), min(p)[0] if p else None, max(p)[0] if p else None,
                 ",".join(sorted({label for _, label in p}))) for i, text in rows for p in [_base_places(text)]]
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, expected))
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


@pytest.fixture(scope="module")
def detections(spark):
    def scan(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {r.doc_id: {s.label for s in r.found.kept} if r.found else set() for r in find_licenses(rows).collect()}
    return scan


def test_longer_and_better_license_rules_win(detections):
    found = detections([
        "GNU Lesser General Public License, version 2.1", "Released under the terms of the GNU General Public License v3",
        "SPDX-License-Identifier: BSD-3-Clause", "CC BY-NC-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0",
        "Copyright 2020 Example Inc. All rights reserved.", "der Mann mit dem Hut", "MIT License and Apache License 2.0"])
    assert found == {0: {"lgpl-2.1"}, 1: {"gpl-3"}, 2: {"bsd-3-clause"}, 3: {"cc-by-nc-sa"}, 4: {"cc-by-sa"},
                     5: {"proprietary"}, 6: set(), 7: {"mit", "apache-2"}}


def test_license_rules_are_valid():
    rules = license_rules()
    assert len(rules) > 250
    for rule in rules:
        re.compile(rule["pattern"])
        if "spdx license identifier" in rule["pattern"]:
            text = rule["pattern"].removeprefix("(?<= )(?:").removesuffix(")(?= )")
            assert re.search(rule["pattern"], f" {text} ") and rule["keyword"] in text.split()


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
         ("block", "org", "/private")]


def test_urls(spark):
    urls = [None, "", "no scheme.com/en/", "http://EXAMPLE.com/en/x?y#z", "https://a.www.example.com/en/", "https://www.example.com/en",
            "http://x.net/es/1", "http://x.net/es", "http://example.com", "http://notexample.com/en/", "a://b://c.com/en/", "http://com/",
            "http://a.org/private-files/x", "http://a.org/priv", "http://a.org/x?u=/private", "http://h.com?x=/en/", "http://É.com/É\n/"]
    found = judge_urls(spark.createDataFrame([(i % 15, u) for i, u in enumerate(urls)], "page_id long, url string"), RULES).collect()

    def expected(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, verdict) for verdict, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, ((i % 15, *expected(u)) for i, u in enumerate(urls))))


def test_languages(spark, documents, odd_rows, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang is not null")
    net = learn_languages(labelled.where("doc_id % 3 > 0"), rows_per_language=500)
    held_out = labelled.where("doc_id % 3 = 0")
    found = identify_languages(held_out, net).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents(odd_rows), net).collect()}
    assert {i for i, (lang, _) in odd.items() if lang == "und"} >= {0, 1, 2, 3}
    assert all(0 <= score <= 1 for _, score in odd.values()) and odd[4][0] != "und"
    assert learn_languages(labelled.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(documents([(1, "text")]), None).collect()} == {"und"}


def test_many_license_phrases_in_one_text(documents):
    started = time.monotonic()
    row = license_report(documents([(1, "so it is under the mit license " * 16_000)])).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (16_000, 3, 7 * 15_999 + 3, "mit")
    assert time.monotonic() - started < 60
