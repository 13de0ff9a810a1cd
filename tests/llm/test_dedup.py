"""Exact, near and line duplicates against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from dairyspec.llm.components import connected_components
from dairyspec.llm.exact_dedup import find_exact_duplicates
from dairyspec.llm.simhash import link_fingerprints, near_duplicates


def _squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[_squeeze(text)].append(doc_id)
    return {(i, min(group), len(group), i == min(group)) for group in groups.values() for i in group}


COPIES = [(i, ["a b", "a  b", "a\tb", " a b", "A b", None, "", "ab", "ba"][i % 9]) for i in range(400)] + [(1000 + i, f"t{i}") for i in range(50)]


def test_exact_duplicates(documents):
    found = find_exact_duplicates(documents(COPIES)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == _expected_groups(COPIES)
    texts = dict(COPIES)
    assert all(r.text_sha256 == hashlib.sha256(_squeeze(texts[r.doc_id]).encode()).hexdigest() for r in found)


def test_exact_duplicates_compare_content_when_digests_clash(documents):
    found = find_exact_duplicates(documents(COPIES), digest=lambda text: F.length(text).cast("string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == _expected_groups(COPIES)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_near_duplicates(documents):
    draw = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{draw.randrange(300)}" for _ in range(120)]
        for _ in range(12):
            edited = list(words)
            for _ in range(draw.randrange(3)):
                edited[draw.randrange(120)] = f"W{draw.randrange(300)}"
            rows.append((len(rows), " ".join(edited)))
    rows += [(500, None), (501, "one"), (502, "one"), (503, "two words"), (504, "\t")]
    found = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    prints = {i: _fingerprint(text) for i, text in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(links) > 50
    assert {i: r.component_id for i, r in found.items()} == _components(prints, links)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000), (7, 3)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r.node: r.component for r in found} == _components({n for ab in links[:-2] for n in ab}, links[:-2])


def test_fingerprint_copies_are_never_broadcast(spark):
    prints = spark.range(200).selectExpr("xxhash64(id) as fingerprint", "1L as copies")
    plan = link_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Broadcast" not in plan
