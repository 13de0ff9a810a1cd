"""Passages that repeat an earlier one, found by sorting suffixes.

Sorting every suffix of a large corpus is not needed to find passages of a given length.  In
each window of that length, the k-gram with the smallest hash is the window's anchor.  Equal
windows have equal anchors, so only suffixes that share an anchor are ever compared:

1. Consecutive windows with the same anchor form a run.  Runs travel as hashes.  A run whose
   anchor no other run has repeats nothing, and a run that equals an earlier one repeats all of it.
2. What is left are runs that share an anchor but differ somewhere, such as those at the ends of
   a repeated passage.  Only their text is fetched, and the suffixes at their windows are sorted.

Suffixes are compared by prefix hashes: the hash of any part of a text comes from two prefix
sums, so a binary search finds how far two suffixes agree.  After the mergesort, each suffix is
compared with its neighbour byte by byte; where a hash misled, the group is sorted anew by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dairyspec.session import materialize, ship_package

GRAM = 24  # bytes of an anchor
BYTES_AT_ONCE = 2_000_000
GROUP_ROWS = 10_000  # runs whose suffixes are sorted together
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_BITS = np.uint64(22)  # places within BYTES_AT_ONCE and an overlap


def powers(count: int, base: int) -> np.ndarray:
    """base^0 to base^(count - 1) modulo 2^64."""
    factors = np.full(count, base % (1 << 64), dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class PrefixHashes:
    """Polynomial hashes of all parts of a byte sequence, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(LETTERS[data] * powers(len(data) + 1, BASE)[:-1], out=self.sums[1:])
        self.inverse = powers(len(data) + 1, pow(BASE, -1, 1 << 64))

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def agreement(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many of the next ``most`` bytes from ``a`` and from ``b`` on agree, by binary search."""
        low = np.where(self.of(a, most) == self.of(b, most), most, 0)
        high = np.full(len(a), most)
        while (todo := np.flatnonzero(low < high - 1)).size:
            middle = (low[todo] + high[todo]) // 2
            same = self.of(a[todo], middle) == self.of(b[todo], middle)
            low[todo] = np.where(same, middle, low[todo])
            high[todo] = np.where(same, high[todo], middle)
        return low


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def find_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: ``start``, ``windows``, ``lead`` (bytes before the
    anchor), ``anchor`` and ``content``, hashes of the anchor and of all bytes of the run."""
    hashes = PrefixHashes(data)
    gram = min(GRAM, length)
    grams = length - gram + 1
    count = len(data) - length + 1
    places = np.arange(len(data) - gram + 1, dtype=np.uint64)
    whole = _mixed(hashes.of(places.astype(np.int64), gram))
    # The hash's upper bits, then the place: the smallest is the first of the smallest.
    order = np.full(-(-len(places) // grams) * grams + grams, np.iinfo(np.uint64).max)
    order[: len(places)] = (whole >> PLACE_BITS << PLACE_BITS) | places
    blocks = order.reshape(-1, grams)
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(ahead[:count], behind[grams - 1: grams - 1 + count])
    anchors = (smallest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    windows = np.diff(np.append(start, count))
    content = _mixed(hashes.of(start, windows + length - 1)) + windows.astype(np.uint64)
    return start, windows, anchors[start] - start, whole[anchors[start]], content


RUN_FIELDS = "doc long, start int, windows int, lead int, anchor long, content long, copy boolean"


def _local_runs(texts: list[tuple[int, int, np.ndarray]], length: int) -> pa.RecordBatch:
    """Runs of some texts, each with its document and its offset there, as a batch.

    Of equal runs, all but the first are marked as copies.  Those need no comparing, so their
    anchor is replaced by a hash that spreads them.
    """
    parts = [(np.full(len(found[0]), doc), found[0] + offset, *found[1:])
             for doc, offset, data in texts for found in [find_runs(data, length)]]
    doc, start, windows, lead, anchor, content = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.lexsort((start, doc, content, anchor))
    again = np.zeros(len(doc), dtype=bool)
    again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
    anchor = np.where(again, _mixed(doc.astype(np.uint64) * np.uint64(BASE) + start.astype(np.uint64)), anchor)
    columns = [doc, start.astype(np.int32), windows.astype(np.int32), lead.astype(np.int32), anchor.view(np.int64), content.view(np.int64), again]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in RUN_FIELDS.split(", ")])


def text_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all documents (``doc``, ``body``); texts shorter than ``length`` have none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, body in zip(batch["doc"].to_pylist(), batch["body"], strict=True):
                data = np.frombuffer(body.as_buffer(), dtype=np.uint8)
                # A long text is cut into parts that share all but one byte of a window.
                for offset in range(0, len(data) - length + 1, BYTES_AT_ONCE):
                    held.append((doc, offset, data[offset: offset + BYTES_AT_ONCE + length - 1]))
                    size += len(held[-1][2])
                    if size >= BYTES_AT_ONCE:
                        yield _local_runs(held, length)
                        held, size = [], 0
        if held:
            yield _local_runs(held, length)

    return docs.where(F.length("body") >= length).mapInArrow(cut, RUN_FIELDS)


def _smaller(hashes: PrefixHashes, data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int, ties: bool) -> np.ndarray:
    """Whether each suffix ``a`` sorts before ``b``, or with ``ties`` before or beside it."""
    same = hashes.agreement(a, b, length)
    last = np.minimum(same, length - 1)
    return np.where(same == length, ties, data[a + last] < data[b + last])


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, places: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """``places`` with each group sorted by the ``length`` bytes from there on; equal ones keep their order.

    Rows of a group stand together.  A bottom-up mergesort: each round, every suffix finds its
    place in the neighbouring sorted part by binary search, for all groups at once.
    """
    places = places.copy()
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(first, len(groups)))
    begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    width = 1
    while (rows := np.flatnonzero(end - begin > width)).size:
        start, stop = begin[rows], end[rows]
        part = (rows - start) // width
        left = part % 2 == 0
        other = np.minimum(start + np.where(left, part + 1, part - 1) * width, stop)
        low, high = other.copy(), np.minimum(other + width, stop)
        mine = places[rows]
        while (todo := np.flatnonzero(low < high)).size:
            middle = (low[todo] + high[todo]) // 2
            theirs = places[middle]
            before = np.empty(len(todo), dtype=bool)
            for side, ties in ((left[todo], False), (~left[todo], True)):
                before[side] = _smaller(hashes, data, theirs[side], mine[todo][side], length, ties)
            low[todo] = np.where(before, middle + 1, low[todo])
            high[todo] = np.where(before, high[todo], middle)
        own = start + part * width
        places[np.minimum(own, other) + (rows - own) + (low - other)] = mine
        width *= 2
    return places


def _checked(data: np.ndarray, places: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places, and whether each one's bytes equal those of the place before it in its group."""
    equal = np.zeros(len(places), dtype=bool)
    wrong = []
    span = np.arange(length)
    for at in range(1, len(places), 50_000):
        rows = np.arange(at, min(at + 50_000, len(places)))
        rows = rows[groups[rows] == groups[rows - 1]]
        before, here = data[places[rows - 1][:, None] + span], data[places[rows][:, None] + span]
        differ = before != here
        equal[rows] = ~differ.any(axis=1)
        spot = differ.argmax(axis=1)[:, None]
        wrong.append(groups[rows[(np.take_along_axis(before, spot, 1) > np.take_along_axis(here, spot, 1))[:, 0]]])
    for group in np.unique(np.concatenate(wrong)) if wrong else []:
        rows = np.flatnonzero(groups == group)
        texts = {place: data[place: place + length].tobytes() for place in sorted(places[rows])}
        places[rows] = sorted(texts, key=texts.get)
        equal[rows[1:]] = [texts[a] == texts[b] for a, b in zip(places[rows[:-1]], places[rows[1:]], strict=True)]
    return places, equal


def repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """``doc``, ``start`` and ``windows`` of the windows in ``table``'s runs that an earlier run has too."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
    doc, start, windows, lead, anchor = (table[c].to_numpy() for c in ("doc", "start", "windows", "lead", "anchor"))
    data = np.frombuffer(b"".join(table["body"].to_pylist()), dtype=np.uint8)
    offsets = np.cumsum(windows + length - 1) - (windows + length - 1)
    run = np.repeat(np.arange(len(doc)), windows)
    within = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Windows can only be equal if the anchor stands at the same place in them.
    key = np.unique(anchor, return_inverse=True)[1][run] * length + (lead[run] - within)
    order = np.argsort(key, kind="stable")
    owner = np.repeat(offsets, windows) + within
    groups = key[order]
    places, equal = _checked(data, sort_suffixes(data, PrefixHashes(data), owner[order], groups, length), groups, length)
    found = np.sort(places[equal])
    of = np.searchsorted(offsets, found, side="right") - 1
    begins = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1] + 1) | (of[1:] != of[:-1])])) if len(found) else found
    of, at = of[begins], found[begins]
    return pa.table({"doc": doc[of], "start": (start[of] + at - offsets[of]).astype(np.int32),
                     "windows": np.diff(np.append(begins, len(found))).astype(np.int32)})


def _repeats_of_hot_anchors(runs: DataFrame, length: int) -> DataFrame:
    """As ``repeated_windows``, for anchors with too many runs for one task.

    Each window's text is a group of its own, combined before it is shuffled.
    """
    windows = runs.select("doc", (F.posexplode(F.sequence(F.lit(1), "windows"))).alias("step", "from"), "start", "body").select(
        "doc", (F.col("start") + F.col("step")).alias("start"), F.substring("body", F.col("from"), F.lit(length)).alias("window"))
    first = windows.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return windows.join(first, "window").where(F.struct("doc", "start") != F.col("first")).select(
        "doc", "start", F.lit(1).alias("windows"))


def repeats(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``start`` and ``windows``: where windows of ``length`` bytes repeat an earlier one.

    ``docs`` has unique numbers ``doc``, which say what is earlier, and texts as bytes in ``body``.
    """
    ship_package(docs.sparkSession)
    order = Window.partitionBy("anchor").orderBy("content", "doc", "start")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = F.col("copy") | F.coalesce(F.lag("content").over(order) == F.col("content"), F.lit(False))
    marked = text_runs(docs, length).select(
        "doc", "start", "windows", "lead", "anchor", same.alias("copy"),
        (F.first("content").over(whole) != F.last("content").over(whole)).alias("varied"))
    marked = materialize(marked.where("copy or varied").drop("varied"), "shared_runs")

    open_runs = marked.where("not copy")
    lists = open_runs.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "lead", "anchor")).alias("runs"))
    texts = materialize(docs.join(lists, "doc").select("doc", "body", F.inline("runs")).withColumn(
        "body", F.substring("body", F.col("start") + 1, F.col("windows") + length - 1)), "run_texts")
    hot = texts.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS).select("anchor")
    hot = materialize(hot, "hot_anchors")
    parts = max(1, texts.count() // GROUP_ROWS)
    sorted_parts = texts.join(hot, "anchor", "left_anti").groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInArrow(
        lambda table: repeated_windows(table, length), "doc long, start int, windows int")
    return marked.where("copy").select("doc", "start", "windows").unionByName(sorted_parts).unionByName(
        _repeats_of_hot_anchors(texts.join(hot, "anchor"), length))


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``doc`` and ``body``: rows with a unique number that follows the order of their ids."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    clashes = rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if dict(rows.dtypes)["doc_id"] in ("bigint", "int") and clashes.isEmpty():
        return rows.withColumn("doc", F.col("doc_id").cast("long"))
    return materialize(rows.orderBy("doc_id", "body").withColumn("doc", F.monotonically_increasing_id()), "numbered_texts")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes of passages that occur earlier.

    A byte goes if ``length`` bytes around it also start earlier, in a document with a smaller
    id or further up in the same one.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes.  A null text counts as empty, and
    texts shorter than ``length`` stay whole.  Of rows that repeat an id the one with the smaller
    text is the earlier; rows without an id come first.  An empty table gives an empty result.
    """
    rows = _numbered(docs, id_col, text_col)
    spans = repeats(rows, length).groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for body, found in zip(batch["body"], batch["spans"], strict=True):
                data = np.frombuffer(body.as_buffer(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int32)
                if found.is_valid:
                    start, windows = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                kept.append(data[~gone].tobytes())
            sizes = [len(k) + r for k, r in zip(kept, removed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "doc", "left").select("doc_id", "body", "spans").mapInArrow(
        cut, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")
