"""Token ids of whole texts, with a memory for words that were encoded before."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count
from string import punctuation

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"

# Byte-level vocabularies write each byte as one visible character: the visible ones of Latin-1
# stand for themselves, and the others get the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - _VISIBLE))}


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids of single words, as unsigned little-endian 32-bit integers, encoded when first asked for.

    Punctuation after a letter or digit begins a token of its own, so a word and the marks at
    its end are looked up apart. Lower-cased Latin letters are already what the tokenizer's own
    preparation would make of them and go straight to its merges, in a quarter of the time.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem, lower = word.rstrip(punctuation), word.lower()
        if stem != word and stem[-1:].lower().isalnum():
            found = self[stem] + self[word[len(stem) :]]
        else:
            if lower.isalpha() and max(lower) < "\u0250":
                ids = [t.id for t in self.merges.tokenize(lower.encode().decode("latin-1").translate(BYTE_NAMES))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found


def _spans(text: str, most: int = 1 << 16) -> Iterator[str]:
    """Cut a long text at blanks, so that only few of its words are in memory at once."""
    at = 0
    while (end := text.find(" ", at + most)) >= 0:
        yield text[at:end]
        at = end + 1
    yield text[at:]


@lru_cache(maxsize=2)
def word_encoder(path: str, remember: int = 300_000) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, each text's as unsigned little-endian 32-bit integers.

    It serves byte-level tokenizers that lower-case and drop white space, whose tokens never
    reach beyond a word: a text's ids are those of its words in order. Words repeat far more
    often than they are new, so each is encoded once and remembered; the memory is emptied
    when it is full.
    """
    known = WordIds(path)

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > remember:
            known.clear()
            known[""] = b""
        plain = (t.replace("\n", " ").replace("\t", " ") for t in texts)
        return [b"".join([b"".join(map(known.__getitem__, span.split(" "))) for span in _spans(t)]) for t in plain]

    return encode


def small_groups(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds little text, or a single long one."""
    for batch in batches:
        size = first = 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            size += length or 0
            if size > most_bytes and row > first:
                yield batch.slice(first, row - first)
                first, size = row, length or 0
        if batch.num_rows > first:
            yield batch.slice(first)


def token_pieces(docs: DataFrame, path: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Tokens of each text, closed by the id ``end`` and cut where they exceed ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length
    and ids (binary, unsigned little-endian 32-bit integers). A null text is an empty one.
    ``task`` and ``nth`` number the pieces of each length: the task that made a piece, and how
    many of that length it had made before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = word_encoder(path)
        step = 4 * capacity
        task, made = TaskContext.get().partitionId(), defaultdict(count)
        for batch in small_groups(batches, "text"):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
                ids = found + end.to_bytes(4, "little")
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // 4, len(part) // 4, part, task, next(made[len(part)])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    kinds = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"
    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text").mapInArrow(cut, kinds)
