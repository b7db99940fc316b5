"""Pack tokenized documents into fixed-length training sequences.

Every document becomes token ids with an end id, cut into full-length pieces
and a remainder. The pieces are packed in groups of bounded size: longest
first, each goes to the sequence with the lowest estimated attention cost
(linear plus quadratic in the lengths of its pieces) that still has room.
Sequences thus fill up while their costs stay alike.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import map_columns

END_ID = 1
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD_SPACE = re.compile(r" (?=\s|$)")
#: Memory for remembered words, in bytes, and the longest word that is remembered.
CACHE_BYTES, LONGEST_CACHED = 96 << 20, 64
#: What an entry takes beside its word's and its ids' own bytes.
ENTRY_BYTES = 200


def byte_ranks(spec: dict) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE vocabulary, where ids follow merge order.

    The file spells bytes as printable characters: printable Latin-1 bytes as
    themselves, the others as the characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    added = {t["id"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if i not in added}


class Encoder(dict):
    """Texts to little-endian 32-bit ids, a word at a time, remembering short words seen before.

    A space that a visible character follows always starts a new unit of the
    byte-level BPE, so words can be encoded apart. Texts with other runs of
    spaces are encoded whole. The strings of the vocabulary's added tokens
    stand for those tokens wherever they occur.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        with open(tokenizer_json, encoding="utf-8") as f:
            spec = json.load(f)
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bpe = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT, mergeable_ranks=byte_ranks(spec), special_tokens=self._added
        )
        self.room = CACHE_BYTES

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> bytes:
        return self._pack(self._bpe.encode_ordinary(text))

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if self.room > 0 and len(word) <= LONGEST_CACHED:
            self[word] = ids
            self.room -= ENTRY_BYTES + 4 * len(word) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return self._pack(self._bpe.encode(text, allowed_special="all"))
        if ODD_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, so its word cache serves all of the worker's tasks."""
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = Encoder(tokenizer_json)
    return _encoders[tokenizer_json]


def pieces(documents: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """One row per document, its pieces as parallel arrays: ``length`` and ``ids_crc32``.

    A null text is empty: its only token is the end id.
    """

    def setup():
        encode, end = encoder(tokenizer_json).encode, np.array([END_ID], "<u4").tobytes()

        def run(ids, texts):
            lengths, sums = [], []
            for text in texts:
                data = memoryview(encode(text or "") + end)
                cuts = range(0, len(data), 4 * capacity)
                lengths.append([min(capacity, (len(data) - c) // 4) for c in cuts])
                sums.append([zlib.crc32(data[c : c + 4 * capacity]) for c in cuts])
            return ids, lengths, sums

        return run

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, length array<long>, ids_crc32 array<long>"
    return map_columns(documents.select("doc_id", "text"), schema, setup)


def assign(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048):
    """Sequence number and offset of each piece, in the order given.

    ``ceil(total / capacity)`` sequences are open from the start; another is
    opened only when a piece fits none.
    """
    opened = max(1, math.ceil(lengths.sum() / capacity))
    room = np.full(opened + len(lengths), capacity)
    cost = np.zeros(len(room))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        n = lengths[i]
        priced = np.where(room[:opened] >= n, cost[:opened], np.inf)
        best = int(priced.argmin())
        if priced[best] == np.inf:
            best, opened = opened, opened + 1
        sequence[i], offset[i] = best, capacity - room[best]
        room[best] -= n
        cost[best] += linear * n + quadratic * n * n
    return sequence, offset


def pack(
    documents: DataFrame, tokenizer_json: str, capacity: int = 2048, group_documents: int = 8192
) -> DataFrame:
    """Place every token of ``documents(doc_id, text)`` in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Documents are dealt into groups of about ``group_documents`` by a hash of
    id and length, so a group fits a task at any input size. Rows that repeat
    an id are packed like any others; an empty table gives no rows.
    """
    groups = max(1, math.ceil(documents.count() / group_documents))
    dealt = pieces(documents, tokenizer_json, capacity).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups))
    )
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {doc_id}, start long, length long, ids_crc32 long, "
        "doc_tokens long, sequence_id long, offset long"
    )

    def place(key, table):
        table = table.sort_by([("doc_id", "ascending")])
        counts = np.array([len(x) for x in table["length"].to_pylist()])
        lengths = np.array(table["length"].combine_chunks().flatten())
        totals = np.add.reduceat(lengths, np.cumsum(counts) - counts)
        before = np.cumsum(lengths) - lengths
        first = np.repeat(before[np.cumsum(counts) - counts], counts)
        sequence, offset = assign(lengths, capacity)
        return pa.table(
            {
                "doc_id": table["doc_id"].combine_chunks().take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                "start": before - first,
                "length": lengths,
                "ids_crc32": table["ids_crc32"].combine_chunks().flatten(),
                "doc_tokens": np.repeat(totals, counts),
                "sequence_id": sequence + (key[0].as_py() << 32),
                "offset": offset,
            }
        )

    return dealt.groupBy("part").applyInArrow(place, schema)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
