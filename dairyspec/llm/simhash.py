"""Near-duplicate documents by SimHash fingerprints and anchor points.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles.  To find fingerprints that differ in few bits, anchors are chosen as the words
of a covering code: every point lies within the code's radius of an anchor.  If two
fingerprints differ in at most t bits, the anchor nearest to one of them lies within radius + t
of the other, so it is enough to copy each fingerprint to all anchors that near and compare it
with those whose nearest anchor this is.

The code covers half a fingerprint: two fingerprints that differ in at most 3 bits differ in at
most 1 bit in one of their halves, which keeps the copies few.  31 bits of a half form a
Hamming code of radius 1, and the last bit is free.  Its 2^27 anchors per half spread the
fingerprints however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.components import connected_components
from dairyspec.llm.skew import join_groups
from dairyspec.session import materialize, ship_package

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
MAX_DISTANCE = 3


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Majority bits over the hashes of all word shingles, repeats included; no words: 0.

    A to Z are lower-cased and words end at ASCII white space.  A text with fewer words than
    a shingle has one shingle, its whole word sequence.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words_per_shingle, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(first, first + SHINGLES_AT_ONCE)
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit number."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words_per_shingle) for text in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint long")


# Position of each set bit xor-ed together gives a Hamming word's syndrome: 0 for an anchor,
# else the position of the one bit to flip.  These are the pairs of positions for each syndrome.
PAIRS = np.array([[(1 << (a - 1)) | (1 << ((a ^ s) - 1)) for a in range(1, 32) if a < (a ^ s)] for s in range(1, 32)],
                 dtype=np.uint32)
FREE_BIT = np.uint32(1 << 31)


def syndromes(halves: np.ndarray) -> np.ndarray:
    found = np.zeros(len(halves), dtype=np.uint32)
    for position in range(1, 32):
        found ^= ((halves >> np.uint32(position - 1)) & np.uint32(1)) * np.uint32(position)
    return found


def nearest_anchor(halves: np.ndarray) -> np.ndarray:
    """The anchor at distance 0 or 1 of each 32-bit half."""
    found = syndromes(halves)
    return halves ^ np.where(found > 0, np.uint32(1) << (np.maximum(found, 1) - 1).astype(np.uint32), np.uint32(0))


def anchors_within_two(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors at distance 2 or less, as (row of the half, anchor)."""
    found, nearest = syndromes(halves), nearest_anchor(halves)
    rows = np.arange(len(halves))
    off = found > 0
    paired = halves[off, None] ^ PAIRS[found[off] - 1]
    return (np.concatenate([rows, rows, np.repeat(rows[off], paired.shape[1])]),
            np.concatenate([nearest, nearest ^ FREE_BIT, paired.ravel()]))


def _halves(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    values = batch["fingerprint"].to_numpy(zero_copy_only=False)
    for side, half in enumerate((values.view(np.uint64) >> np.uint64(32), values.view(np.uint64) & np.uint64(0xFFFFFFFF))):
        yield side, values, half.astype(np.uint32)


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for side, values, half in _halves(batch):
            key = nearest_anchor(half).astype(np.int64) * 2 + side
            yield pa.RecordBatch.from_arrays([pa.array(values), batch["copies"], pa.array(key)],
                                             names=["fingerprint", "copies", "anchor"])


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaders = batch["leader"].to_numpy(zero_copy_only=False)
        for side, values, half in _halves(batch):
            rows, anchors = anchors_within_two(half)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[rows]), pa.array(leaders[rows]), pa.array(anchors.astype(np.int64) * 2 + side)],
                names=["near", "near_leader", "anchor"])


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per fingerprint with its number of ``copies``.  Not every such pair
    is returned: at each anchor the fingerprint with most copies leads, those near enough are
    linked to it, and pairs under one leader are connected already and left out.
    """
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"the anchors cover up to {MAX_DISTANCE} differing bits")
    homes = materialize(prints.mapInArrow(_homes, "fingerprint long, copies long, anchor long"), "home_anchors")
    first = homes.groupBy("anchor").agg(F.max(F.struct("copies", "fingerprint"))["fingerprint"].alias("lead"))
    led = materialize(
        homes.join(first.hint("merge"), "anchor").groupBy("fingerprint").agg(
            F.max(F.when(_apart("fingerprint", "lead") <= max_distance, F.col("lead"))).alias("lead"))
        .select("fingerprint", F.coalesce("lead", "fingerprint").alias("leader")), "led_fingerprints")
    # The optimizer takes the copies for as small as the fingerprints that they are made from, and
    # would send all of them through the driver to broadcast them.
    near = led.mapInArrow(_copies, "near long, near_leader long, anchor long").hint("merge")
    across = (
        homes.join(led.hint("merge"), "fingerprint").join(near, "anchor")
        .where((F.col("leader") != F.col("near_leader")) & (F.col("fingerprint") != F.col("near"))
               & (_apart("fingerprint", "near") <= max_distance))
        .select(F.col("fingerprint").alias("src"), F.col("near").alias("dst")))
    return across.union(led.where("fingerprint != leader").select("fingerprint", "leader")).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to.  Null texts and texts without
    words have fingerprint 0 and are linked like others.  Rows without an id keep a null
    component unless linked rows have ids.  Repeated rows are returned each.
    """
    rows = materialize(fingerprints(docs, words_per_shingle, id_col, text_col), "fingerprints")
    groups = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                         "fingerprint_groups")
    parts = connected_components(link_fingerprints(groups.select("fingerprint", "copies"), max_distance))
    member = groups.join(parts, groups["fingerprint"] == parts["node"], "left") \
        .select("fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("component"))
    linked = member.join(parts.select("component").distinct(), "component", "left_semi")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component", "left").select(
        "fingerprint", "copies", F.coalesce("component_id", "first_id").alias("component_id"))
    return join_groups(rows, named, "fingerprint", "copies", "doc_id", rows.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
