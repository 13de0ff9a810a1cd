"""Token counts of whole documents under a given tokenizer.

Huge documents are encoded in overlapping chunks with offsets.  Two neighbouring chunks are
spliced where both hold the same token at the same place and a blank follows it: no tokenizer
of the supported kinds lets a token run across the end of a word, so what comes after such a
boundary is encoded the same from either chunk.  Where an overlap has no such boundary, it is
widened until it has one or the chunks become one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.session import ship_package

BLANKS = frozenset(" \t\n\r")
MEMO_WORDS = 2_000_000

Token = tuple[int, int, int]  # start, end and id


class Encoder:
    """One interface to both libraries; built from the file's bytes, so tasks need no path."""

    def __init__(self, name: str, content: bytes, whole_words: bool = False):
        self.memo: dict[str, int] | None = {} if whole_words else None
        if name.endswith(".model"):
            import sentencepiece

            self.pieces, self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content), None
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.pieces, self.tokenizer = None, Tokenizer.from_str(content.decode())
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text, encoded whole."""
        if self.pieces:
            return [len(ids) for ids in self.pieces.encode(texts, num_threads=1)]
        if self.memo is None:
            return [len(found) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [self._count_words(text) for text in texts]

    def _count_words(self, text: str) -> int:
        """Each distinct word is encoded once, and its count reused."""
        words = text.split(" ")
        new = [word for word in set(words) if word not in self.memo]
        if new:
            if len(self.memo) > MEMO_WORDS:
                self.memo.clear()
                new = list(set(words))
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.memo.update(zip(new, map(len, found), strict=True))
        return sum(map(self.memo.__getitem__, words))

    def tokens(self, text: str, at: int) -> list[Token]:
        """Tokens with offsets, moved by the text's own offset ``at`` in its document."""
        if self.pieces:
            # This library counts offsets in bytes of UTF-8.
            is_first = (np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80
            place = [at, *(np.cumsum(is_first) + at).tolist()]
            return [(place[p.begin], place[p.end], p.id) for p in self.pieces.encode(text, return_type="proto").pieces]
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(a + at, b + at, i) for (a, b), i in zip(found.offsets, found.ids, strict=True)]


@lru_cache(maxsize=1)
def encoder_for(name: str, content: bytes, whole_words: bool) -> Encoder:
    """The encoder of this Python worker, which later tasks reuse with all it has seen."""
    return Encoder(name, content, whole_words)


def _boundary(text: str, left: list[Token], right: list[Token], start: int, end: int) -> int | None:
    """Last place in the overlap where both chunks end the same token and a blank follows."""
    ours = {token for token in left if token[0] > start}
    return max((b for token in right if token in ours and start < (b := token[1]) < end and text[b] in BLANKS
                and text[b - 1] not in BLANKS), default=None)


def count_long(encoder: Encoder, text: str, chunk: int, overlap: int) -> int:
    """Tokens of one text from overlapping chunks; equal to the count of the text encoded whole."""
    total, cut, start, end = 0, 0, 0, min(chunk, len(text))
    left = encoder.tokens(text[:end], 0)
    while end < len(text):
        width, found = overlap, None
        while found is None and end - width > max(cut, start):
            right_start, right_end = end - width, min(end - width + max(chunk, 2 * width), len(text))
            right = encoder.tokens(text[right_start:right_end], right_start)
            found = _boundary(text, left, right, right_start, end)
            width *= 2
        if found is None:
            end = min(end + max(chunk, end - start), len(text))
            left = encoder.tokens(text[start:end], start)
            continue
        total += sum(cut <= a and b <= found for a, b, _ in left)
        left, cut, start, end = right, found, right_start, right_end
    return total + sum(a >= cut for a, _, _ in left)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, chunk: int = 32_768, overlap: int = 256,
                 whole_words: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece; begin and end tokens are not added.  Texts above ``chunk`` characters are
    encoded in chunks.  ``whole_words`` states that the tokenizer drops blanks and never joins
    what they separate; repeated words are then encoded once.  Null and empty texts have no
    tokens; repeated rows are counted each.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast((os.path.basename(tokenizer_path), file.read()))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(*model.value, whole_words)
        for batch in batches:
            texts = batch["text"].to_pylist()
            short = iter(encoder.counts([text for text in texts if len(text) <= chunk]))
            found = [next(short) if len(text) <= chunk else count_long(encoder, text, chunk, overlap) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(found, pa.int64()), pa.array([n > limit for n in found])],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_tokens long, over_limit boolean")
