"""Removal of passages that an earlier document already holds, word for word.

Every document is cut into non-overlapping blocks of half the passage length.
Wherever a passage of full length is repeated, it covers one whole block of
the document that has it first, so looking up every rolling window of block
length in the index of blocks finds an anchor in each repeat. Around the
anchors, hits are extended: all full-length windows that cover one are
compared by a 64-bit hash, and the union of those that repeat is the maximal repeat.

Documents are never compared in pairs. Windows travel as packed arrays of
codes, dealt by hash, so a passage in a third of all documents costs one code
for each, and a task holds only the distinct windows of its share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatframes.llm.text_map import covered, free_name, mix, text_bytes, window_hashes, word_hashes

PASSAGE_WORDS = 50
_FLUSH_WINDOWS = 1_000_000
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def _codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper half, 32 further bits of the hash in the lower."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _packed(buckets: np.ndarray, ids: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    """One row per bucket: its ids, how many values each has, and the values.

    There is one bucket and id per value, and equal ids stand together.
    """
    order = np.argsort(buckets.astype(np.uint16) if len(buckets) and buckets.max() < 65536 else buckets,
                       kind="stable")
    buckets, ids, values = buckets[order].astype(np.int64), ids[order], values[order]
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        starts = np.flatnonzero(np.append(True, ids[a + 1:b] != ids[a:b - 1]))
        counts = np.diff(starts, append=b - a)
        yield (int(buckets[a]), ids[a:b][starts].astype("<i8").tobytes(),
               counts.astype("<u4").tobytes(), values[a:b].tobytes())


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == size else np.minimum(values[:span - size], values[size - span:])


def _emit_blocks(buckets: int, block: int, words: int):
    """Packed codes of all rolling windows, and of the blocks that serve as anchors."""
    names = ["bucket", "ids", "counts", "codes", "probe"]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]

    def flush(ids: list, codes: list) -> pa.RecordBatch:
        rows = []
        for probe, parts in ((True, codes), (False, [c[::block] for c in codes])):
            values = np.concatenate(parts)
            rows += [(*row, probe) for row in _packed(
                values >> np.uint64(32), np.repeat(ids, [len(p) for p in parts]), values.astype("<u4"))]
        return _batch(rows, names, kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = text.as_py().split()
                if len(parts) >= words:
                    found = _codes(window_hashes(word_hashes(parts), block), buckets)
                    ids.append(doc)
                    codes.append(found)
                    size += len(found)
                if size >= _FLUSH_WINDOWS:
                    yield flush(ids, codes)
                    ids, codes, size = [], [], 0
        if size:
            yield flush(ids, codes)
    return run


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up windows among the blocks of their bucket, which come before them.

    Gives (doc_id, code) of each window found in an earlier document's block,
    and the same for the earliest document that has the block.
    """
    none = (np.empty(0, "<u4"), np.empty(0, "<i8"))
    at, parts, anchors, first = None, [none], None, None
    for batch in batches:
        out_ids, out_codes = [], []
        for bucket, ids, counts, codes, probe in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.repeat(np.frombuffer(ids, "<i8"), np.frombuffer(counts, "<u4"))
            codes = np.frombuffer(codes, "<u4")
            if bucket != at:
                at, parts, anchors = bucket, [none], None
            if not probe:
                parts.append((codes, ids))
                continue
            if anchors is None:
                anchors, first = (np.concatenate(x) for x in zip(*parts))
                order = np.lexsort((first, anchors))
                anchors, first = anchors[order], first[order]
                new = np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)]
                anchors, first, parts = anchors[new], first[new], []
            if not len(anchors):  # no block of any document fell into this bucket
                continue
            place = np.minimum(np.searchsorted(anchors, codes), len(anchors) - 1)
            hit = (anchors[place] == codes) & (first[place] < ids)
            sources = np.unique(place[hit])
            base = np.int64(bucket) << 32
            out_ids += [ids[hit], first[sources]]
            out_codes += [base | codes[hit].astype(np.int64), base | anchors[sources].astype(np.int64)]
        if out_ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_ids)), pa.array(np.concatenate(out_codes))],
                                             names=["doc_id", "code"])


def _emit_passages(buckets: int, block: int, words: int, names: list[str]):
    """Full-length windows that cover an anchor, packed by document and bucket.

    A window's bucket comes from the lowest block hash inside it, so it is the
    same in every document, and neighbours mostly share theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            for doc, text, hits in zip(columns[0].to_pylist(), columns[1], columns[2]):
                hashes = word_hashes((text.as_py() or "").encode().split())
                if len(hashes) < words:
                    continue
                blocks = window_hashes(hashes, block)
                anchors = np.flatnonzero(np.isin(_codes(blocks, buckets).astype(np.int64), hits.values.to_numpy()))
                # A window that starts up to words - block earlier covers the anchor.
                near = np.flatnonzero(covered(np.maximum(anchors - (words - block), 0), words - block + 1,
                                              len(blocks))[:len(hashes) - words + 1])
                dealt = _lowest(blocks, words - block + 1)[near] % np.uint64(buckets)
                windows = window_hashes(hashes, words)[near].astype("<u8")
                rows += [(row[0], doc, row[3]) for row in _packed(dealt, np.zeros(len(near), np.int64), windows)]
            yield _batch(rows, ["bucket", "doc_id", "passages"], [pa.int32(), pa.int64(), pa.binary()])
    return run


def _repeated(buckets: int):
    """Windows that a smaller doc_id has too, packed by bucket of the doc_id.

    Rows come by bucket and doc_id.
    """
    names, kinds = ["bucket", "ids", "counts", "passages"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, doc_at, seen, own = None, None, set(), set()
        for batch in batches:
            ids, found = [], []
            for bucket, doc, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != at:
                    at, doc_at, seen, own = bucket, doc, set(), set()
                if doc != doc_at:
                    seen |= own
                    doc_at, own = doc, set()
                windows = np.frombuffer(packed, "<u8").tolist()
                again = [w for w in windows if w in seen]
                own.update(windows)
                ids += [doc] * len(again)
                found += again
            ids = np.array(ids, np.int64)
            yield _batch(list(_packed(mix(ids.view(np.uint64)) % np.uint64(buckets), ids, np.array(found, "<u8"))),
                         names, kinds)
    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a task's buckets, with all its repeated windows."""
    ids, windows = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for batch in batches:
        for _, docs, counts, packed in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(np.repeat(np.frombuffer(docs, "<i8"), np.frombuffer(counts, "<u4")))
            windows.append(np.frombuffer(packed, "<u8"))
    ids, windows = np.concatenate(ids), np.concatenate(windows)
    order = np.argsort(ids, kind="stable")
    ids, windows = ids[order], windows[order]
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)] if len(ids) else [0]
    for at in range(0, len(cuts) - 1, 1000):
        part = list(zip(cuts[at:at + 1000], cuts[at + 1:at + 1001]))
        yield _batch([(int(ids[a]), windows[a:b].tobytes()) for a, b in part], ["doc_id", "_repeats"],
                     [pa.int64(), pa.binary()])


def _cut(words: int, names: list[str]):
    """Drop the words that repeated windows cover; the rest keeps its white space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, found in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()):
                parts = (text or "").encode().split()
                totals.append(len(parts))
                removed.append(0)
                if found:
                    windows = window_hashes(word_hashes(parts), words)
                    starts = np.flatnonzero(np.isin(windows, np.frombuffer(found, "<u8")))
                    gone = covered(starts, words, len(parts))
                    removed[-1] = int(gone.sum())
                    pieces = _WORD_AND_SPACE.findall(text.encode())
                    text = b"".join(p for p, g in zip(pieces, gone.tolist()) if not g).decode()
                texts.append(text)
            columns = list(batch.columns[:len(names)])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=[*names, "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus n_words and n_removed.

    A passage is ``words`` consecutive words of one document. Each word that
    lies in a passage which also occurs in a document with a smaller
    ``doc_id`` is removed; passages are judged on the texts as given. Text
    without a repeat is returned unchanged, and so are null texts and rows
    without a doc_id, which are no source for others either. Rows that share
    a doc_id count as one document. Existing columns named n_words or
    n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    if dict(docs.dtypes)["doc_id"] != "bigint":
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    names, block = docs.columns, words // 2
    found, cut = free_name(docs, "_hits"), free_name(docs, "_repeats")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = docs.filter(F.col("doc_id").isNotNull())

    windows = known.select("doc_id", text_bytes().alias("text")).mapInArrow(
        _emit_blocks(buckets, block, words), "bucket int, ids binary, counts binary, codes binary, probe boolean")
    hits = (windows.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "probe")
            .mapInArrow(_probe, "doc_id long, code long")
            .groupBy("doc_id").agg(F.collect_set("code").alias(found)))
    # All columns go along, so that the same shuffle of texts serves the last join too.
    anchored = known.join(hits, "doc_id")
    passages = anchored.mapInArrow(
        _emit_passages(buckets, block, words, ["doc_id", "text", found]), "bucket int, doc_id long, passages binary")
    repeats = (passages.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "doc_id")
               .mapInArrow(_repeated(buckets), "bucket int, ids binary, counts binary, passages binary")
               .repartitionById(buckets, "bucket").mapInArrow(_by_document, "doc_id long, _repeats binary")
               .withColumnRenamed("_repeats", cut))

    schema = StructType(known.schema.fields).add("n_words", "long").add("n_removed", "long")
    none = F.lit(None).cast("binary")
    lost = docs.filter(F.col("doc_id").isNull())
    return (known.join(repeats, "doc_id", "left").select(*names, cut)
            .unionByName(lost.select(*names, none.alias(cut)))
            .mapInArrow(_cut(words, names), schema))
