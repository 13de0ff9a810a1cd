"""A small byte convolutional network for telling languages apart, trained with numpy.

Filters of several widths slide over the bytes of a fixed-length window.  Each filter's largest
response in the window is kept, and a softmax over these maxima gives the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
OVERLAP = max(WIDTHS) - 1
WINDOWS_AT_ONCE = 64
BLANK = 0x20


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in windows, with each window's text and number of own bytes.

    A window also holds the first bytes of the next one, so no filter position is lost.
    A to Z are lower-cased.
    """
    parts, owners, sizes = [], [], []
    for owner, text in enumerate(texts):
        content = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
        count = -(-len(content) // WINDOW)
        padded = np.full(count * WINDOW + OVERLAP, BLANK, dtype=np.uint8)
        padded[: len(content)] = content
        parts.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW + OVERLAP)[::WINDOW] if count
                     else np.empty((0, WINDOW + OVERLAP), dtype=np.uint8))
        owners.append(np.full(count, owner))
        sizes.append(np.minimum(len(content) - np.arange(count) * WINDOW, WINDOW))
    return np.concatenate(parts), np.concatenate(owners), np.concatenate(sizes)


@dataclass
class LanguageNet:
    labels: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 256, FILTERS): a filter's weight for a byte at a place
    weights: np.ndarray  # (filters of all widths, labels)
    bias: np.ndarray

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """(window, position, filter) responses of one width, for training."""
        return sum(self.filters[width][k][windows[:, k:k + WINDOW]] for k in range(width))

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Responses summed for each pair of neighbouring bytes, which halves the lookups."""
        return {width: [
            (weights[k][:, None] + (weights[k + 1] if k + 1 < width else np.zeros_like(weights[k]))[None]).reshape(-1, FILTERS)
            for k in range(0, width, 2)] for width, weights in self.filters.items()}

    def logits(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        found = np.empty((len(windows), len(self.labels)), dtype=np.float32)
        for first in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[first:first + WINDOWS_AT_ONCE].astype(np.int32)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            pairs = np.concatenate([pairs, part[:, -1:] * 256 + BLANK], axis=1)
            pooled = []
            for width in WIDTHS:
                total = tables[width][0][pairs[:, :WINDOW]]
                for k, table in enumerate(tables[width][1:], 1):
                    total += table[pairs[:, 2 * k:2 * k + WINDOW]]
                pooled.append(total.max(axis=1))
            found[first:first + len(part)] = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias
        return found

    def predict(self, texts: list[str], tables: dict[int, list[np.ndarray]]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text, from the mean over its windows by their bytes."""
        windows, owners, sizes = windows_of(texts)
        total = np.zeros((len(texts), len(self.labels)))
        np.add.at(total, owners, self.logits(windows, tables) * sizes[:, None])
        mean = total / np.maximum(np.bincount(owners, weights=sizes, minlength=len(texts)), 1)[:, None]
        odds = np.exp(mean - mean.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        return [self.labels[best] for best in odds.argmax(axis=1)], odds.max(axis=1)


def train(texts: list[str], languages: list[str], epochs: int = 8, rate: float = 0.1, seed: int = 7) -> LanguageNet:
    """Fit the network on labelled texts by stochastic gradient descent with Adagrad steps."""
    draw = np.random.default_rng(seed)
    labels = sorted(set(languages))
    windows, owners, _ = windows_of(texts)
    truth = np.array([labels.index(language) for language in languages])[owners]
    count = FILTERS * len(WIDTHS)
    net = LanguageNet(labels, {w: draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                      draw.normal(0, 0.1, (count, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32))
    steps = {id(p): np.full_like(p, 1e-3) for p in [*net.filters.values(), net.weights, net.bias]}

    def move(parameter: np.ndarray, gradient: np.ndarray) -> None:
        steps[id(parameter)] += gradient ** 2
        parameter -= rate * gradient / np.sqrt(steps[id(parameter)])

    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for first in range(0, len(order), WINDOWS_AT_ONCE):
            chosen = order[first:first + WINDOWS_AT_ONCE]
            part, rows = windows[chosen], np.arange(len(chosen))
            peaks, pooled = {}, []
            for width in WIDTHS:
                response = net.responses(part, width)
                peaks[width] = response.argmax(axis=1)
                pooled.append(np.take_along_axis(response, peaks[width][:, None], axis=1)[:, 0])
            features = np.maximum(np.concatenate(pooled, axis=1), 0)
            logits = features @ net.weights + net.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            odds[rows, truth[chosen]] -= 1
            odds /= len(chosen)
            back = (odds @ net.weights.T) * (features > 0)
            move(net.weights, features.T @ odds)
            move(net.bias, odds.sum(axis=0))
            for place, width in enumerate(WIDTHS):
                gradient = np.zeros_like(net.filters[width])
                for k in range(width):
                    np.add.at(gradient[k], (part[rows[:, None], peaks[width] + k], np.arange(FILTERS)),
                              back[:, place * FILTERS:(place + 1) * FILTERS])
                move(net.filters[width], gradient)
    return net
