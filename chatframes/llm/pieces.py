"""Unigram tokenization into SentencePiece pieces, and its exact inverse.

A text is split into the pieces whose log scores add up to the most. Pieces sit in
a double-array trie over UTF-8 bytes, and the best split is found by the
Viterbi algorithm, for many words at once: numpy arrays hold the trie states and
best scores of many bytes. A character that no piece covers falls back to
its bytes. The whitespace marker stands for a space, so decoding joins the
pieces, turns markers into spaces and drops the one put before the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.text_map import text_bytes

MARKER = "▁"
# How much worse than the worst piece a byte fallback scores.
FALLBACK_PENALTY = 10.0
_KEPT_CHUNKS = 300_000
_CELLS = 100_000
_GAP = 256  # stands between chunks, where no byte can


class PieceModel:
    """Pieces with log scores, and the ids of the 256 bytes.

    ``pieces`` maps ids to (piece, score). Pieces may start with any number of
    whitespace markers, and have none further on.
    """

    def __init__(self, pieces: dict[int, tuple[str, float]], byte_ids: list[int]):
        if bad := [p for p, _ in pieces.values() if MARKER in p.lstrip(MARKER)]:
            raise ValueError(f"pieces with a marker inside: {bad[:5]}")
        self.bytes = {i: p.replace(MARKER, " ").encode() for i, (p, _) in pieces.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.table = pa.array([self.bytes.get(i) for i in range(max(self.bytes) + 1)], pa.binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.full(max(self.bytes) + 1, -np.inf)
        for i, (_, score) in pieces.items():
            self.scores[i] = score
        self.fallback = min(s for _, s in pieces.values()) - FALLBACK_PENALTY
        self.longest = max(len(self.bytes[i]) for i in pieces)
        self._build({self.bytes[i]: i for i in pieces})

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model with byte fallback.

        A model built by merging holds ranks, not log scores. Its pieces get the
        scores of Zipf's law, by which a piece's chance falls with its rank.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(s == int(s) for s in scores):
            scores = [-log(2 - s) for s in scores]
        return cls({i: (model.id_to_piece(i), s) for i, s in zip(plain, scores)},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _build(self, ids: dict[bytes, int]) -> None:
        """Place the trie so that state s goes by byte b to base[s] + b if owner there is s."""
        children: dict[bytes, list[int]] = {b"": []}
        for piece in sorted(ids):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in children:
                    children[piece[:end]] = []
                    children[piece[:end - 1]].append(piece[end - 1])
        size = 2 * len(children) + 1024
        base, owner, found = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        free, place = np.ones(size, bool), {b"": 0}
        tried = {}  # where the last node with as many children found room
        free[0] = False
        # Nodes with many children are the hardest to place, so they come first at each depth.
        for node in sorted(children, key=lambda p: (len(p), -len(children[p]))):
            state = place.pop(node)
            found[state] = ids.get(node, -1)
            if not (after := np.array(children[node])).size:
                continue
            at = tried.get(len(after), 1)
            while True:
                if at + 512 > len(free):
                    grow = len(free)
                    base, owner, found, free = (np.concatenate([a, np.full(grow, v, a.dtype)]) for a, v in (
                        (base, 0), (owner, -1), (found, -1), (free, True)))
                spots = np.flatnonzero(free[at:at + 256]) + at - after[0]
                spots = spots[spots >= 0]
                spots = spots[free[spots[:, None] + after].all(1)] if len(spots) else spots
                if len(spots):
                    break
                at += 256
            base[state] = spots[0]
            free[spots[0] + after] = False
            owner[spots[0] + after] = state
            place |= {node + bytes([b]): int(spots[0]) + b for b in after.tolist()}
            tried[len(after)] = at
        self.base, self.owner, self.found = (a.astype(np.int32) for a in (base, owner, found))

    def encode_chunks(self, chunks: list[bytes]) -> list[np.ndarray]:
        """The best split of each chunk."""
        split = self.split(pa.array(chunks, pa.binary()))
        return np.split(split.values.to_numpy(), split.offsets.to_numpy()[1:-1])

    def split(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """The ids of the best split of each chunk, found for about a hundred thousand bytes at a time."""
        data, offsets = _flat(chunks)
        ids, counts, at = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0
        while at < len(chunks):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CELLS, "right")) - 1)
            found, count = self._viterbi(data[offsets[at]:offsets[end]], np.diff(offsets[at:end + 1]))
            ids.append(found)
            counts.append(count)
            at = end
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))

    def _matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in ``text``, walking the trie from all places at once."""
        start = np.flatnonzero(text < _GAP).astype(np.int32)
        state, found = np.zeros(len(start), np.int32), []
        for length in range(1, self.longest + 1):
            after = self.base[state] + text[start + (length - 1)]
            alive = np.flatnonzero(self.owner[after] == state)
            if not len(alive):
                break
            state, start = after[alive], start[alive]
            ids = self.found[state]
            whole = np.flatnonzero(ids >= 0)
            found.append((start[whole], start[whole] + np.int32(length), ids[whole]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int32),) * 3

    def _viterbi(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks of ``data``, and how many each chunk has."""
        # A gap follows each chunk. No piece reaches over it, and a chunk's end is not the next one's start.
        ends = np.cumsum(lengths + 1) - 1
        text = np.full(len(data) + len(lengths), _GAP, np.int32)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = data
        first = np.repeat((ends - lengths).astype(np.int32), lengths + 1)

        start, end, ids = self._matches(text)
        # Characters that are no piece fall back to their bytes, if they end in the chunk.
        every = np.flatnonzero(inside).astype(np.int32)
        after = every + (1 + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)).astype(np.int32)
        known = np.zeros(len(text), np.int32)
        single = end == start + 1 + (text[start] >= 0xC0) + (text[start] >= 0xE0) + (text[start] >= 0xF0)
        known[start[single]] = 1
        rest = (known[every] == 0) & (after <= first[every] + np.repeat(lengths, lengths))
        start, end = np.concatenate([start, every[rest]]), np.concatenate([end, after[rest]])
        ids = np.concatenate([ids, np.full(len(start) - len(ids), -1, np.int32)])
        gain = np.where(ids >= 0, self.scores[ids], self.fallback)

        # Pieces that start equally far into their chunks have different ends, so they are tried together.
        depth = start - first[start]
        order = np.argsort(depth.astype(np.int16) if depth.max(initial=0) < 1 << 15 else depth, kind="stable")
        start, end, ids, gain = start[order], end[order], ids[order], gain[order]
        best, piece, before = np.full(len(text), -np.inf), np.full(len(text), -1, np.int32), first.copy()
        best[ends - lengths] = 0
        edges = np.concatenate([[0], np.cumsum(np.bincount(depth))]).tolist()
        for low, high in zip(edges, edges[1:]):
            where, score = end[low:high], best[start[low:high]] + gain[low:high]
            better = np.flatnonzero(score > best[where])
            where = where[better]
            best[where], piece[where], before[where] = score[better], ids[low:high][better], start[low:high][better]

        # Walk back from every end at once, and mark where the chosen pieces end.
        chosen, at = np.zeros(len(text), bool), ends[lengths > 0]
        while len(at):
            chosen[at] = True
            at = before[at]
            at = at[at > first[at]]
        at = np.flatnonzero(chosen)
        sizes = np.where(piece[at] >= 0, 1, at - before[at])
        out, last = np.repeat(piece[at], sizes), np.cumsum(sizes)
        byte = np.flatnonzero(out < 0)
        place = np.repeat(before[at] - last + sizes, sizes)[byte] + byte
        out[byte] = self.byte_ids[text[place]]
        total = np.concatenate([[0], last])[np.searchsorted(at, ends, "right")]
        return out, np.diff(total, prepend=0)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, without the space put before it; null for null."""
        pieces = self.table.take(ids.flatten())
        if pieces.null_count:
            raise ValueError("ids without a piece")
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        data, offsets = _flat(pieces)
        ends = offsets[np.concatenate([[0], np.cumsum(sizes)])]
        kept = np.ones(len(data), bool)
        kept[ends[:-1][sizes > 0]] = False
        ends = (ends - np.concatenate([[0], np.cumsum(sizes > 0)])).astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data[kept])])
        return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())


def _flat(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, and where each one starts and the last one ends."""
    offsets = np.frombuffer(values.buffers()[1] or bytes(4), np.int32)[values.offset:][:len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _chunks(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The texts, each after a space, cut before every run of spaces, and where each text's chunks start."""
    data, offsets = _flat(pc.binary_join_element_wise(b"", texts, b" "))
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    starts[offsets[:-1]] = True
    cuts = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
    chunks = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return chunks, np.searchsorted(cuts, offsets)


def _model(path: str | None) -> PieceModel:
    return PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(docs: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """One row per document: doc_id and ``ids``, the pieces of its whole text.

    A null text counts as empty; an empty text is the marker alone. Repeated
    rows give repeated results and other columns are ignored. The model is by
    default the one in $TOKENIZER_DIR; its size depends on the vocabulary only,
    so it is sent to all tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or _model(None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        known, known_ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                chunks, firsts = _chunks(batch.column(1))
                chunks = chunks.dictionary_encode()
                if len(known) > _KEPT_CHUNKS:
                    known, known_ids = known[:0], known_ids[:0]
                new = chunks.dictionary.filter(pc.invert(pc.is_in(chunks.dictionary, known)))
                known = pa.concat_arrays([known, new])
                known_ids = pa.concat_arrays([known_ids, pieces.split(new)])
                ids = known_ids.take(pc.index_in(chunks.dictionary, known).take(chunks.indices))
                lists = pa.ListArray.from_arrays(ids.offsets.take(pa.array(firsts)), ids.values)
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` of its ids; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model or _model(None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*batch.columns, shared.value.decode(batch.column(1))],
                                                 names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
