"""How the tokens of two tokenizers overlap, in each text and over the whole corpus.

Side A is byte-level BPE, side B SentencePiece BPE. A link is an overlap of two tokens
in a text. How often each pair of ids is linked in the corpus decides which partner
suits an id best. There are far more links than fit in memory, so they are counted
outside it:

1. Each task aligns its texts and writes the links as compressed runs, cut by a radix
   of the B id: which pairs each text holds, and how often each pair occurs.
2. Runs of pair counts are merged with a heap. They are sorted by B id first, so that all
   partners of an id come together and the most frequent one is known.
3. The other runs are read again, and every text gets the counts of its pairs.

Both tokenizers start a new token at a single space. Text is therefore aligned
word by word, and each word only once while it is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.packing import PATTERN
from chatframes.llm.text_map import text_bytes
from chatframes.session import scratch_path

COUNT_PARTS, LINK_PARTS = 256, 8  # powers of two
MERGED_AT_ONCE = 512
LINK_RUNS_A_TASK = 64
_SLICE_BYTES = 4 << 20
_KEPT_WORDS = 300_000
_PAIRS_HELD = 1 << 20
_COUNTED = np.dtype([("pair", "<u4"), ("count", "<u8")])
_LINKED = np.dtype([("pair", "<u4"), ("place", "<u4"), ("links", "<u4")])

# Spaces that may stand inside a token, and single ones, which only begin one.
_INNER_SPACE = re.compile(r"\s \s|  | \Z")
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def words_of(text: str) -> list[str]:
    """Parts of the text that tokenize on their own, each without the space before it."""
    spaced = " " + text
    if _INNER_SPACE.search(spaced):
        return [part[1:] for part in _LONE_SPACE.split(spaced)]
    return text.split(" ")


def _pack(rows: np.ndarray) -> bytes:
    """Compressed columns of sorted rows."""
    columns = [np.diff(rows[n], prepend=rows[n].dtype.type(0)) if n == "pair" else rows[n] for n in rows.dtype.names]
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def _unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    data = zstandard.decompress(data)
    rows, at = np.empty(len(data) // kind.itemsize, kind), 0
    for name in kind.names:
        column = np.frombuffer(data, kind[name], len(rows), at)
        rows[name] = np.cumsum(column, dtype=column.dtype) if name == "pair" else column
        at += column.nbytes
    return rows


def _totals(rows: np.ndarray) -> np.ndarray:
    """Sorted rows of pairs and counts with each pair once."""
    rows = rows[np.argsort(rows["pair"], kind="stable")]
    first = np.flatnonzero(np.diff(rows["pair"].astype(np.int64), prepend=-1))
    out = rows[first]
    if len(rows):
        out["count"] = np.add.reduceat(rows["count"], first)
    return out


class WordAlignments(dict):
    """Numbers of the words met so far, and how the tokens of each overlap.

    ``learn`` fills in the words that were looked up since it was last called.
    """

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        super().__init__()
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                  else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.b_bytes = pieces
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, pieces)))
        # Ids as they are written inside and at the end of a group, A before B.
        self.names = [b"%d%c" % (i, mark) for ids, marks in ((self.a_sizes, b",|"), (pieces, b",;"))
                      for i in range(len(ids)) for mark in marks]
        self.name_sizes = np.array(list(map(len, self.names)))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.links: list[bytes] = []
        self.texts: list[bytes] = []
        self.counts = np.empty((0, 4), np.int64)  # A tokens, B tokens, groups, and whether the bytes differ

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.links) + len(self.new)
        self.new.append(word)
        return number

    def learn(self) -> None:
        words, self.new = self.new, []
        if not words:
            return
        a, b = [self.a.encode_ordinary(" " + w) for w in words], self.b.encode(words, num_threads=1)
        counts = np.array([list(map(len, a)), list(map(len, b)), *[[0] * len(words)] * 2]).T
        spelled = [(" " + w).encode() for w in words]
        b_flat = list(chain.from_iterable(b))
        if b"".join(map(self.b_bytes.__getitem__, b_flat)) != b"".join(spelled):
            for k, (ids, spelling) in enumerate(zip(b, spelled)):
                if b"".join(map(self.b_bytes.__getitem__, ids)) != spelling:
                    a[k], b[k], spelled[k], counts[k] = [], [], b"", (0, 0, 0, 1)
            b_flat = list(chain.from_iterable(b))
        a_ids, b_ids = np.fromiter(chain.from_iterable(a), np.int64), np.array(b_flat, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        word_ends = np.cumsum([len(s) for s in spelled])

        # Between two neighbouring token ends lie exactly one A token and one B token: a link.
        cuts, both = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        links = pair_codes(a_ids[np.searchsorted(a_ends, cuts)], b_ids[np.searchsorted(b_ends, cuts)]).tobytes()
        ends = np.searchsorted(cuts, word_ends, "right")
        self.links += [links[4 * i:4 * j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
        counts[:, 2] = np.diff(np.searchsorted(both, word_ends, "right"), prepend=0)

        group = [np.searchsorted(both, x) for x in (a_ends, b_ends)]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        names = np.concatenate([2 * a_ids + (both[group[0]] == a_ends),
                                2 * len(self.a_sizes) + 2 * b_ids + (both[group[1]] == b_ends)])[order]
        written = b"".join(map(self.names.__getitem__, names.tolist()))
        ends = np.append(0, np.cumsum(self.name_sizes[names]))[np.cumsum(counts[:, 0] + counts[:, 1])]
        self.texts += [written[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
        self.counts = np.concatenate([self.counts, counts])


def pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of ids. The low bits of the B id come first, as they spread evenly."""
    return ((b % COUNT_PARTS << 8 | b // COUNT_PARTS) << 16 | a).astype("<u4")


def _parts(rows: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted rows by the leading bits of their pairs."""
    ends = np.searchsorted(rows["pair"], np.arange(1, parts + 1, dtype=np.int64) * ((1 << 32) // parts))
    for part, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        if start < end:
            yield part, rows[start:end]


_WRITTEN = ("kind string, run long, place long, n_a long, n_b long, n_groups long, n_links long, "
            "groups_sha256 string, part int, data binary")


def _align(folder: str, id_type: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and runs of its slice's links and of the task's pair counts."""
    known, counted, run = WordAlignments(folder), [], TaskContext.get().partitionId() << 32
    kinds = [id_type, pa.string(), *[pa.int64()] * 6, pa.string(), pa.int32(), pa.binary()]
    names = ["doc_id", *(c.split()[0] for c in _WRITTEN.split(", "))]

    def rows(kind: str, **columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns |= {"kind": [kind] * size, "run": [run] * size}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[n], k) if n in columns else pa.nulls(size, k) for n, k in zip(names, kinds)], names=names)

    def runs(kind: str, table: np.ndarray, parts: int) -> pa.RecordBatch:
        made = [(part, _pack(some)) for part, some in _parts(table, parts)]
        return rows(kind, part=[p for p, _ in made], data=[d for _, d in made])

    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // _SLICE_BYTES
        for start in (starts := np.flatnonzero(np.diff(sizes, prepend=-1)).tolist()):
            end = min((s for s in starts if s > start), default=batch.num_rows)
            part = batch.slice(start, end - start)
            if len(known) > _KEPT_WORDS:
                known.forget()
            texts = [list(map(known.__getitem__, words_of(t.decode()))) if t else [] for t in part["text"].to_pylist()]
            known.learn()
            ends = np.cumsum([0, *map(len, texts)])
            sums = np.concatenate([np.zeros((1, 4), np.int64), known.counts[list(chain.from_iterable(texts))].cumsum(0)])
            counts = np.diff(sums[ends], axis=0)
            counts[counts[:, 3] > 0] = 0
            texts = [words if n else [] for words, n in zip(texts, counts[:, 0].tolist())]
            digests = [hashlib.sha256(b"".join(map(known.texts.__getitem__, words))[:-1]).hexdigest() if words else ""
                       for words in texts]
            n_links = counts[:, 0] + counts[:, 1] - counts[:, 2]
            yield rows("text", doc_id=part["doc_id"], place=np.arange(len(texts)), n_a=counts[:, 0], n_b=counts[:, 1],
                       n_groups=counts[:, 2], n_links=n_links, groups_sha256=digests)

            pairs = np.frombuffer(b"".join(known.links[w] for words in texts for w in words), "<u4").astype(np.uint64)
            keys, links = np.unique(pairs << np.uint64(32) | np.repeat(np.arange(len(texts), dtype=np.uint64), n_links),
                                    return_counts=True)
            linked = np.empty(len(keys), _LINKED)
            linked["pair"], linked["place"], linked["links"] = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF), links
            yield runs("links", linked, LINK_PARTS)
            added = np.empty(len(keys), _COUNTED)
            added["pair"], added["count"] = linked["pair"], links
            counted.append(_totals(added))
            if sum(map(len, counted)) > _PAIRS_HELD:
                counted = [_totals(np.concatenate(counted))]
            run += 1
    if counted:
        yield runs("counts", _totals(np.concatenate(counted)), COUNT_PARTS)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of pair counts from all runs of each group, which come together."""
    def merged(runs: list[bytes]) -> bytes:
        pairs, counts = [], []
        for pair, count in heapq.merge(*(_unpack(r, _COUNTED).tolist() for r in runs)):
            if pairs and pairs[-1] == pair:
                counts[-1] += count
            else:
                pairs.append(pair)
                counts.append(count)
        table = np.empty(len(pairs), _COUNTED)
        table["pair"], table["count"] = pairs, counts
        return _pack(table)

    def row(key: tuple[int, int], runs: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int64()),
                                           pa.array([merged(runs)])], names=["part", "run", "data"])

    key, held = None, []
    for batch in batches:
        for part, share, data in zip(*(batch[c].to_pylist() for c in ("part", "share", "data"))):
            if held and key != (part, share):
                yield row(key, held)
                held = []
            key = part, share
            held.append(data)
    if held:
        yield row(key, held)


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the corpus-wide counts of its pairs add up to for each text of each run.

    The counts of all pairs that a group of runs can have come before it.
    """
    counts, key, known = [], None, None
    for batch in batches:
        for *now, run, data in zip(*(batch[c].to_pylist() for c in ("part", "share", "run", "data"))):
            if now != key:
                key, counts, known = now, [], None
            if run is None:
                counts.append(_unpack(data, _COUNTED))
                continue
            if known is None:
                known = np.concatenate(counts)
                known = known[np.argsort(known["pair"])]
                partners = np.flatnonzero(np.diff(known["pair"].astype(np.int64) >> 16, prepend=-1))
                most = np.maximum.reduceat(known["count"], partners)
                best = known["count"] == np.repeat(most, np.diff(np.append(partners, len(known))))
            rows = _unpack(data, _LINKED)
            at = np.searchsorted(known["pair"], rows["pair"])
            sums = np.zeros((2, int(rows["place"].max()) + 1), np.int64)
            links = rows["links"].astype(np.int64)
            np.add.at(sums[0], rows["place"], links * best[at])
            np.add.at(sums[1], rows["place"], links * known["count"][at].astype(np.int64))
            places = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), run)), pa.array(places), *map(pa.array, sums[:, places])],
                                             names=["run", "place", "n_best", "count_sum"])


def _pair_counts(runs: DataFrame) -> DataFrame:
    """Runs of pair counts merged until each part has one, a bounded number at a time."""
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    while True:
        shares = max(1, -(-most // MERGED_AT_ONCE))
        share = F.pmod(F.xxhash64("run"), F.lit(shares)).alias("share")
        runs = runs.select("part", share, "data").repartition("part", "share").sortWithinPartitions(
            "part", "share").mapInArrow(_merge, "part int, run long, data binary").checkpoint()
        if shares == 1:
            return runs
        most = shares


def aligned_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """One row per text: how its tokens group and link, and how common its links are.

    Returns doc_id; n_a and n_b, its tokens on both sides; n_groups, the parts between
    places where tokens of both sides end; n_links; n_best, the links with the most frequent
    partner of their B id, ties included; count_sum, the corpus-wide counts of its links added
    up; and groups_sha256, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, and those that side B can't spell byte by byte (such as
    those with U+2581), have no tokens: zeros and an empty digest. Repeated rows count as
    further texts, a null doc_id is passed on, and other columns are ignored. ``tokenizers`` is
    the folder of both vocabularies, by default $TOKENIZER_DIR.
    """
    spark, folder = docs.sparkSession, tokenizers or os.environ["TOKENIZER_DIR"]
    id_field = docs.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    path = scratch_path(spark, "token-links")
    docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        partial(_align, folder, to_arrow_type(id_field)), f"doc_id {id_field.simpleString()}, {_WRITTEN}").write.partitionBy(
        "kind").parquet(path)
    # A kind without rows has no folder, so the schema is given.
    written = spark.read.schema(f"doc_id {id_field.simpleString()}, {_WRITTEN}").parquet(path)

    counts = _pair_counts(written.filter("kind = 'counts'").select("part", "run", "data"))
    links = written.filter("kind = 'links'").select("part", "run", "data")
    shares = max(1, -(-links.select("run").distinct().count() // LINK_RUNS_A_TASK))
    spread = links.select("part", F.pmod(F.xxhash64("run"), F.lit(shares)).alias("share"), "run", "data")
    needed = counts.select((F.col("part") / (COUNT_PARTS // LINK_PARTS)).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
                           F.lit(None).cast("long").alias("run"), "data")
    given = (needed.unionByName(spread).repartition("part", "share")
             .sortWithinPartitions("part", "share", F.col("run").asc_nulls_first())
             .mapInArrow(_give_back, "run long, place long, n_best long, count_sum long")
             .groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return written.filter("kind = 'text'").join(given, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")
