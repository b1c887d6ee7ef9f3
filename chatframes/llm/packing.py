"""Packing of tokenized documents into training sequences with little padding.

Documents are cut into pieces no longer than a sequence. Pieces are dealt into
random groups of documents, and each group is packed on its own by first-fit
decreasing: longest piece first, into the first sequence with room. A
tournament tree over the room left finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.text_map import free_name, text_bytes

CAPACITY = 1024
GROUP_DOCUMENTS = 10_000
END_OF_TEXT = "<|endoftext|>"
# What the vocabulary's tokens never cross.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEPT_CHUNKS = 600_000
# No token crosses a single space between two other characters.
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class ByteBpe:
    """Byte-level BPE that remembers the ids of recent chunks between spaces."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self._known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks in one call, told apart by the end-of-text id."""
        plain = [c for c in chunks if END_OF_TEXT not in c]
        ids = self._encoding.encode(END_OF_TEXT.join(plain), allowed_special="all")
        ids = np.array([*ids, self._encoding.eot_token], "<u4")
        ends = np.flatnonzero(ids == self._encoding.eot_token).tolist()
        data, start = ids.tobytes(), 0
        for chunk, end in zip(plain, ends):
            self._known[chunk] = data[4 * start:4 * end]
            start = end + 1
        for chunk in set(chunks).difference(plain):
            self._known[chunk] = np.array(self._encoding.encode(chunk, allowed_special="all"), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        # With its space, a chunk is the same wherever it stands.
        split = [_LONE_SPACE.split(text) for text in texts]
        if len(self._known) > _KEPT_CHUNKS:
            self._known.clear()
        known = self._known
        if new := list(set().union(*split).difference(known)):
            self._learn(new)
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids, closed by id 0 and cut into pieces.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned
    32-bit numbers), and ``group_key``, which is the same for all pieces of a
    row. A null text counts as empty, and an empty one is the closing id
    alone. ``vocabulary`` is a rank file, by default the one in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("group_key"), text_bytes().alias("text"))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows, source = [], []
                for k, ids in enumerate(bpe.encode([t.as_py().decode() for t in batch.column(2)])):
                    ids += bytes(4)  # the closing id 0
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        rows.append((start, min(capacity, total - start), total, ids[4 * start:4 * (start + capacity)]))
                        source.append(k)
                of_row = pa.array(source, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of_row), batch.column(1).take(of_row),
                     *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "group_key", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, group_key long, start long, length long, doc_tokens long, ids binary")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[k] is the most that a bin below node k has left
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``group_key``.

    Each row has a ``length`` from 1 to ``capacity``. Rows are dealt to
    ``groups`` groups by ``group_key`` and packed there; all other columns are
    passed on.
    """
    names = [c for c in pieces.columns if c not in ("group_key", "sequence_id", "offset")]
    group = free_name(pieces, "_group")
    dealt = pieces.select(*names, F.pmod(F.xxhash64("group_key", F.lit(1)), F.lit(groups)).alias(group))
    schema = dealt.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(k, "ascending") for k in ("doc_id", "start")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        bins += table[group][0].as_py() << 32
        return table.select(names).append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets))

    return dealt.groupBy(group).applyInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Returns doc_id, start, length, doc_tokens, ids_crc32, sequence_id and
    offset, and the token ids themselves unless ``with_ids`` is false.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    pieces = token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces if with_ids else pieces.drop("ids"), groups)
