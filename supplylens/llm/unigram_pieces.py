"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the vocabulary's pieces so that their log probabilities sum
highest (Viterbi). Pieces are found in a double-array trie over bytes, where one
addition and one comparison follow an edge; many words step through it at once.
Characters without a piece become byte pieces. Spaces stand inside pieces as the
marker U+2581, one is added before the text, and decoding undoes both.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from supplylens.llm.frames import SLICE_ROWS, map_columns

MARKER = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Memory for remembered words, in bytes, and the longest word that is remembered, in bytes.
CACHE_BYTES, LONGEST_CACHED = 160 << 20, 64
#: What an entry takes beside its word, and each of its ids.
ENTRY_BYTES, ID_BYTES = 230, 36


@dataclass
class Trie:
    """Double-array trie: the child of ``node`` by byte ``b`` is ``base[node] + b``
    if ``parent`` of that slot is ``node``. ``piece`` is the id ending there, or -1."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    tree: dict = {}
    for key in pieces:
        at = tree
        for byte in key:
            at = at.setdefault(byte, {})
    size = 4 * sum(map(len, pieces)) + 4096
    base, parent, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    parent[0], taken[0] = 0, 1
    # Nodes with several children are placed at a pointer that only moves on;
    # those with one child, most of them, fill the gaps.
    front = gap = 1
    queue = [(0, b"", tree)]
    for node, key, children in queue:
        piece[node] = pieces.get(key, -1)
        if len(children) == 1:
            (only,) = children
            gap = taken.index(0, max(gap, only + 1))
            start = gap - only
        elif children:
            while any(taken[front + b] for b in children):
                front += 1
            start = front
        for b, below in children.items():
            base[node] = start
            taken[start + b] = 1
            parent[start + b] = node
            queue.append((start + b, key + bytes([b]), below))
    return Trie(base, parent, piece)


class Vocabulary:
    """Pieces of a SentencePiece model file with log probabilities.

    A unigram model's scores are log probabilities. A model trained by merges
    has ranks (0, -1, -2, ...) instead; those become log probabilities by
    Zipf's law, the piece of rank r being as likely as 1 / (r + 2.7).
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.text_of = [model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        pieces = {}
        for i in ids:
            if model.is_byte(i):
                byte = int(BYTE_PIECE.fullmatch(model.id_to_piece(i))[1], 16)
                self.byte_ids[byte], self.text_of[i] = i, bytes([byte])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[self.text_of[i]] = i
        scores = np.array([model.get_score(i) for i in ids])
        used = scores[list(pieces.values())]
        if (used == np.round(used)).all():
            scores = -np.log(2.7 - scores)
            scores -= np.log(np.exp(scores[list(pieces.values())]).sum())
        self.scores = scores
        #: A byte piece is less likely than any other.
        self.byte_score = scores[list(pieces.values())].min() - 10
        self.trie = build_trie(pieces)
        # Pieces hold spaces only at their start, so a text can be cut before each run of spaces.
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("pieces that hold a space after other characters are not supported")
        self.word = re.compile(rb" *[^ ]+| +" if any(b"\n" in p for p in pieces) else rb" *[^ \n]+| +|\n")


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.known: dict[bytes, list[int]] = {}
        self.room = CACHE_BYTES

    def viterbi(self, words: list[bytes]) -> list[list[int]]:
        """Best pieces of each word. All words advance together, one byte at a time."""
        trie, scores = self.v.trie, self.v.scores
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        order = order.tolist()
        # A zero byte after each word ends every walk: no piece holds one.
        data = np.frombuffer(b"".join(words[i] + b"\0" for i in order), np.uint8).astype(np.int32)
        first = np.cumsum(sizes + 1) - sizes - 1
        best = np.full(len(data), -np.inf)
        best[first] = 0.0
        came, by = np.zeros(len(data), np.int64), np.full(len(data), -1, np.int64)
        for p in range(int(sizes.max(initial=0))):
            active = np.searchsorted(-sizes, -p)  # words longer than p, which come first
            start = first[:active] + p
            start = start[best[start] > -np.inf]
            if not len(start):
                continue
            # Without a piece, the character at hand becomes byte pieces.
            lead = data[start]
            n = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            self._offer(best, came, by, start, start + n, best[start] + n * self.v.byte_score, -1)
            node, at = np.zeros(len(start), np.int32), start
            while len(start):
                byte = data[at]
                below = trie.base[node] + byte
                alive = np.flatnonzero((trie.parent[below] == node) & (byte > 0))
                node, at, start = below[alive], at[alive] + 1, start[alive]
                piece = trie.piece[node]
                ends = np.flatnonzero(piece >= 0)
                self._offer(best, came, by, start[ends], at[ends], best[start[ends]] + scores[piece[ends]], piece[ends])
        out: list = [None] * len(words)
        came_list, by_list = came.tolist(), by.tolist()
        for i, begin, size in zip(order, first.tolist(), sizes.tolist(), strict=True):
            ids, at = [], begin + size
            while at > begin:
                before = came_list[at]
                if by_list[at] >= 0:
                    ids.append(by_list[at])
                else:
                    ids.extend(self.v.byte_ids[data[before:at]][::-1].tolist())
                at = before
            out[i] = ids[::-1]
        return out

    @staticmethod
    def _offer(best, came, by, start, end, score, piece):
        better = score > best[end]
        end = end[better]
        best[end], came[end] = score[better], start[better]
        by[end] = piece if isinstance(piece, int) else piece[better]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; an empty or null text has none."""
        cut = [self.v.word.findall(b" " + t.encode()) if t else [] for t in texts]
        new = list({w for words in cut for w in words} - self.known.keys())
        found = dict(zip(new, self.viterbi(new), strict=True))
        known = self.known
        if self.room > 0:
            short = {w: ids for w, ids in found.items() if len(w) <= LONGEST_CACHED}
            known |= short
            self.room -= sum(ENTRY_BYTES + len(w) + ID_BYTES * len(ids) for w, ids in short.items())
        out = []
        for words in cut:
            ids: list[int] = []
            for w in words:
                ids += known[w] if w in known else found[w]
            out.append(np.array(ids, np.int32))
        return out


def as_text(pieces: bytes) -> str:
    """Joined pieces without the space that leads every encoded text. Bytes that do not form UTF-8 become U+FFFD."""
    return pieces[1:].decode(errors="replace")


_encoders: dict[str, Encoder] = {}


def encoder(model_file: str) -> Encoder:
    """One encoder per Python worker, which reads the model file where it runs."""
    if model_file not in _encoders:
        _encoders[model_file] = Encoder(Vocabulary(model_file))
    return _encoders[model_file]


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, n_bytes)`` of every row: piece ids, and how many are byte pieces.

    Null and empty texts have no ids. Rows that repeat an id are encoded one by one.
    """

    def setup():
        e = encoder(model_file)

        def run(doc_ids, texts):
            ids = e.encode(texts)
            return doc_ids, ids, [int(np.isin(x, e.v.byte_ids).sum()) for x in ids]

        return run

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return map_columns(documents.select("doc_id", "text"), f"doc_id {doc_id}, ids array<int>, n_bytes long", setup)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a further column ``text``, which its ``ids`` encode; null ids give an empty text."""
    encoded = encoded.drop("text")

    def run(batches):
        e = encoder(model_file)
        pieces = pa.array(e.v.text_of, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = part.column("ids")
                lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
                joined = pc.binary_join(pa.ListArray.from_arrays(ends, pieces.take(ids.flatten())), b"")
                texts = pa.array([as_text(x) for x in joined.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))
