"""A weighted backoff automaton over bytes, and the n-gram counts it is built from.

States are contexts, the last bytes read.  A state has an arc with a smoothed probability for
each byte seen after its context.  For any other byte, its failure arc leads to the next shorter
context at the price of a backoff weight.  Reading a text left to right moves through the states
and adds up log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

ORDER = 6  # bytes in an n-gram: a context of five and the byte after it
END = 0x0A  # ends each text; normalised texts hold no line breaks
PADDING = bytes([END]) * (ORDER - 1)
CODES_AT_ONCE = 1 << 21
SCORED_AT_ONCE = 1 << 18
MIX = 40503  # odd, so that it permutes the two-byte contexts
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> bytes:
    """A to Z lower-cased, words separated by one blank, and an end mark."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + bytes([END])


def gram_codes(content: bytes) -> np.ndarray:
    """The n-gram that ends at each byte, as a number; texts start after end marks."""
    padded = np.frombuffer(PADDING + content, dtype=np.uint8).astype(np.int64)
    codes = np.zeros(len(content), dtype=np.int64)
    for place in range(ORDER):
        codes = (codes << 8) | padded[place:place + len(content)]
    return codes


def merged_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)


def count_grams(contents: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-gram codes and counts, in parts of bounded size."""
    waiting, size = [], 0
    keys, counts = [], []
    for content in contents:
        waiting.append(gram_codes(content))
        size += len(content)
        if size > CODES_AT_ONCE:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            keys, counts = map(list, zip(merged_counts([*keys, found], [*counts, n]), strict=True))
            waiting, size = [], 0
            if len(keys[0]) > CODES_AT_ONCE:
                yield keys[0], counts[0]
                keys, counts = [], []
    if waiting:
        found, n = np.unique(np.concatenate(waiting), return_counts=True)
        keys, counts = [*keys, found], [*counts, n]
    if keys:
        yield merged_counts(keys, counts)


def block_of(last_two: np.ndarray, blocks: int) -> np.ndarray:
    """The block of a context by its last two bytes; all its suffixes of two bytes or more share it."""
    return last_two * MIX % 65536 * blocks // 65536


class Automaton:
    """States with arcs and failure arcs, as sorted tables of n-gram codes.

    An arc's code is its context and the byte after it.  With several blocks, this one holds the
    states whose last two bytes fall into ``block``, and scores only the bytes read from them.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray,
                 block: int = 0, blocks: int = 1):
        """``codes`` are all full n-grams of the block, ``pairs`` the two-byte n-grams of all blocks.

        Only these counts are kept and sent to tasks; the tables are built where they are first used.
        """
        self.grams, self.pairs = (codes, counts), (pairs, pair_counts)
        self.mine = block_of(np.arange(65536), blocks) == block if blocks > 1 else None
        self.levels = []

    def _build(self) -> None:
        for length in range(ORDER):
            source, n = self.pairs if length < 2 else self.grams
            arcs, n = merged_counts([source & ((1 << (8 * (length + 1))) - 1)], [n])
            contexts, own = np.unique(arcs >> 8, return_inverse=True)
            kinds = np.bincount(own, minlength=len(contexts))
            all_seen = np.bincount(own, weights=n, minlength=len(contexts)) + kinds
            backoff = kinds / all_seen
            chance = n / all_seen[own] + backoff[own] * self._chance(arcs, length - 1)
            self.levels.append((arcs, chance, contexts, backoff))
        self.grams = self.pairs = None
        # Most lookups end at the slot of their hash; the others search the sorted codes.
        self.arcs, chance = self.levels[-1][:2]
        self.weight = np.log10(chance)
        self.shift = np.uint64(64 - max(1, (2 * len(self.arcs)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        self.slots[self._slot(self.arcs)] = np.arange(len(self.arcs))

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.view(np.uint64) * SPREAD) >> self.shift).astype(np.int64)

    def _chance(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Probability of each code's last byte after the ``length`` bytes before it."""
        if length < 0:
            return np.full(len(codes), 1 / 256)
        codes = codes & ((1 << (8 * (length + 1))) - 1)
        arcs, chance, contexts, backoff = self.levels[length]
        place, seen = _find(arcs, codes)
        found = np.empty(len(codes))
        found[seen] = chance[place[seen]]
        others = codes[~seen]
        if len(others):
            place, known = _find(contexts, others >> 8)
            price = np.ones(len(others))
            price[known] = backoff[place[known]]
            found[~seen] = price * self._chance(others, length - 1)
        return found

    def weights(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each n-gram's last byte after the others."""
        if not self.levels:
            self._build()
        if not len(self.arcs):
            return np.log10(self._chance(codes, ORDER - 1))
        place = self.slots[self._slot(codes)]
        found = self.weight[place]
        missed = np.flatnonzero(self.arcs[place] != codes)
        place, seen = _find(self.arcs, codes[missed])
        found[missed[seen]] = self.weight[place[seen]]
        found[missed[~seen]] = np.log10(self._chance(codes[missed[~seen]], ORDER - 1))
        return found

    def score(self, contents: Iterable[bytes]) -> np.ndarray:
        """Log10 probability of each text, or this block's share of it."""
        found, waiting, size = [np.zeros(0)], [], 0
        for content in contents:
            waiting.append(gram_codes(content))
            size += len(content)
            if size > SCORED_AT_ONCE:
                found.append(self._score(waiting))
                waiting, size = [], 0
        if waiting:
            found.append(self._score(waiting))
        return np.concatenate(found)

    def _score(self, texts: list[np.ndarray]) -> np.ndarray:
        codes, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        if self.mine is not None:
            here = self.mine[(codes >> 8) & 65535]
            codes, owner = codes[here], owner[here]
        return np.bincount(owner, weights=self.weights(codes), minlength=len(texts))


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted
