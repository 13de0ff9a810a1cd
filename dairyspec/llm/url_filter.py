"""Allow and block URLs by host and path prefix with a trie.

The trie is keyed by host labels from the top-level domain down, then by path segments.  A URL
walks it once, and the deepest rule on its way decides, so a longer rule overrides a shorter
one whether it allows or blocks.  Rule lists are small configuration; their size is checked
before the trie is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.session import ship_package

MAX_RULES = 1_000_000

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


@dataclass
class Node:
    """Rules that end here: ``rule`` after whole segments, ``partial`` inside the next segment."""

    children: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    rule: tuple[str, str] | None = None
    partial: list[tuple[str, tuple[str, str]]] = field(default_factory=list)


def _segments(path: str) -> list[str]:
    """Path pieces that each end in a slash, and what follows the last slash."""
    return [piece + "/" for piece in path.split("/")[:-1]] + [path.rsplit("/", 1)[-1]]


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """Trie of (verdict, host, path) rules; of two equal rules the first one counts."""
    root = Node()
    for count, (verdict, host, path) in enumerate(rules):
        if count >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules do not fit a broadcast trie")
        node = root
        for label in reversed(host.split(".")):
            node = node.children.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *whole, rest = _segments(path)
        for piece in whole:
            node = node.children.setdefault(piece, Node())
        entry = (verdict, host + path)
        if rest:
            node.partial.append((rest, entry))
            node.partial.sort(key=lambda item: -len(item[0]))
        elif node.rule is None:
            node.rule = entry
    return root


def match(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """Verdict and text of the longest rule that fits the host and starts the path."""
    best = None
    node = trie
    segments = _segments(path)
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        place, found = node.paths, None
        for piece in segments:
            if place is None:
                break
            found = place.rule or found
            found = next((entry for start, entry in place.partial if piece.startswith(start)), found)
            place = place.children.get(piece)
        else:
            found = place.rule if place is not None and place.rule else found
        best = found if found and (best is None or len(found[1]) > len(best[1])) else best
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z
    lower-cased; the path follows up to ``?`` or ``#``.  A null URL or one without ``://`` has
    neither.  Pages that no rule fits get the ``default`` verdict and a null rule.  Repeated
    pages are judged each; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(build_trie(rules))
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("page_id"),
                         F.translate(F.regexp_extract(url, HOST, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                     "abcdefghijklmnopqrstuvwxyz").alias("host"),
                         F.regexp_extract(url, PATH, 1).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match(trie.value, host, path)
                     for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f and f[1] for f in found], pa.string()),
                 pa.array([f[0] if f else default for f in found], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    kind = dict(parts.dtypes)["page_id"]
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
