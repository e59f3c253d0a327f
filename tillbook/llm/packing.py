"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the
binary digits of its length.  Every piece is a sequence of its own: sequences
of one length form a bucket from which whole batches are drawn, so nothing is
padded and no sequence crosses documents.
"""

from __future__ import annotations

import re
from array import array

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The fast encoder runs out of stack on very long runs of white space.
LONG_SPACE = re.compile(r"\s{1000}")

MAX_LENGTH = 1024
END_OF_DOCUMENT = 0

#: How byte-level vocabularies split a text before merging: contractions,
#: words, numbers and punctuation with the space before them, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLOCK = 1 << 20  # token ids handed over at a time


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by bytes.  Vocabulary files write printable bytes as their own
    character and the others, in order, as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


class ByteLevelEncoder:
    """Ids of whole texts, as little-endian 32-bit integers in bytes."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        words = {t: i for t, i in self.tokenizer.get_vocab().items() if t not in self.special}
        # The same merges as the tokenizer's, several times as fast.
        self.merge = tiktoken.Encoding(
            "documents", pat_str=SPLIT, mergeable_ranks=merge_ranks(words), special_tokens={}
        ).encode_ordinary

    def encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text) or any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.merge(text)).tobytes()


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to `tokens`: as many of `max_length` as fit,
    then the binary digits of the rest, longest first."""
    whole, rest = divmod(tokens, max_length)
    return [max_length] * whole + [1 << b for b in range(max_length.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, vocabulary: str, max_length: int = MAX_LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Sequences as rows: (id, start, length, ids, doc_tokens, sequence_id, offset).

    `vocabulary` is the content of a byte-level tokenizer file.  A document is
    its text's ids and an end token; null and empty texts are the end token
    alone.  `ids` holds little-endian 32-bit integers; `start` counts the ids of
    the document before the piece; `offset` is always 0, as a piece is its own
    sequence.  `length` is the bucket: write with `partitionBy("length")` to
    draw batches of one length.  Repeated rows are packed once each; other
    columns of `docs` are not read.  `max_length` must be a power of two."""
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def table(rows, batch):
        doc, start, length, ids, tokens = zip(*rows) if rows else [()] * 5
        long = [pa.array(x, pa.int64()) for x in (start, length, tokens)]
        return pa.RecordBatch.from_arrays(
            [pa.array([d.as_py() for d in doc], batch.schema.field("id").type), *long[:2], pa.array(ids, pa.binary()), long[2]],
            ["id", "start", "length", "ids", "doc_tokens"],
        )

    def pack(batches):
        encoder = ByteLevelEncoder(vocabulary)  # one a task, so that workers don't hold it ever after
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column("id"), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, max_length):
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], tokens))
                    start += length
                held += tokens
                if held >= _BLOCK:
                    yield table(rows, batch)
                    rows, held = [], 0
            yield table(rows, batch)

    kind = dict(docs.dtypes)[id_col]
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, f"id {kind}, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.select(
        F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
