"""Similarity join of documents by the words they share in runs of five.

Similarity is the Jaccard coefficient of two documents' sets of five-word
shingles. The join goes from cheap to exact:

1. Copies are folded into one representative, and each gets a MinHash signature.
2. Bands of the signature bring possible pairs together.
3. Pairs are compared a few MinHash values at a time. After each step the
   matches so far give a posterior for the similarity, and a pair is dropped
   once it reaches the threshold with less than a given probability.
4. What remains is verified on the full shingle sets.

Pairs are only ever held inside a task. Steps 3 and 4 pass on how many links
each text has and just enough links to keep linked texts connected. Large
groups are cut into blocks, and every pair of blocks is its own piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.blocks import block_pairs, sorted_runs
from chatframes.llm.text_map import free_name, map_texts, mix, window_hashes, word_hashes
from chatframes.operators.graph import connected_components
from chatframes.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares no band with probability (1 - 0.8**4)**32 < 1e-7.
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-7
COMPARE_BLOCK, VERIFY_BLOCK = 1024, 256
_COLUMNS = 4096

_FACTORS = (mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_OFFSETS = mix(np.arange(1001, VALUES + 1001, dtype=np.uint64)).astype(np.uint32)


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    words = word_hashes(text.split())
    return np.unique(window_hashes(words, max(1, min(size, len(words)))))


def _signature(hashes: np.ndarray) -> np.ndarray:
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(lowest, (values[at:at + 2048, None] * _FACTORS + _OFFSETS).min(0), out=lowest)
    return lowest


def _sketch(text: bytes) -> tuple:
    """Two hashes that identify the words in order, and the signature."""
    words = word_hashes(text.split())
    if not len(words):
        return None, None, None
    whole = [window_hashes(words, len(words), family).view(np.int64)[0].item() for family in (0, 1)]
    return *whole, _signature(shingles(text)).tobytes()


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest matching values, of those compared, that keep a pair in the race.

    With a uniform prior, the similarity's posterior after m matches of n is
    Beta(m + 1, n - m + 1). It exceeds t with the probability that n + 1
    draws of chance t give at most m successes.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += comb(compared + 1, matches) * threshold**matches * (1 - threshold)**(compared + 1 - matches)
        if total >= tolerance:
            return matches
    return compared


def _stars(linked, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked row with the smallest id that a chain of links leads to.

    ``linked(i, rest)`` says which of ``rest`` link to row i. Rows already
    reached aren't compared again, so a tight group takes few comparisons.
    """
    left, centres, members = np.arange(len(ids)), [], []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        for at in reached:  # grows while it is read
            if not len(left):
                break
            found = linked(at, left)
            reached += left[found].tolist()
            left = left[~found]
        if len(reached) > 1:
            group = ids[reached]
            members.append(group[group != group.min()])
            centres.append(np.full(len(members[-1]), group.min()))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *centres]), np.concatenate([none, *members])


def _compare(threshold: float, tolerance: float):
    least = [(end, least_matches(end, threshold, tolerance)) for end in range(STEP, VALUES + 1, STEP)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, 3):
            ids = group["id"].to_numpy()
            values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)

            def likely(i: int, rest: np.ndarray) -> np.ndarray:
                alive, matches = np.arange(len(rest)), np.zeros(len(rest), np.int64)
                for end, least_so_far in least:
                    part = slice(end - STEP, end)
                    matches = matches + (values[rest[alive], part] == values[i, part]).sum(1)
                    keep = matches >= least_so_far
                    alive, matches = alive[keep], matches[keep]
                found = np.zeros(len(rest), bool)
                found[alive] = True
                return found

            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _stars(likely, ids)], names=["u", "v"])
    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        marks = np.zeros((len(sets), min(_COLUMNS, int(column[b - 1]) - first + 1)), np.float32)
        marks[owner[a:b], column[a:b] - first] = 1
        common += marks @ marks.T
    return common


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, 3):
            ids, block = group["id"].to_numpy(), group["block"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            size = np.array([len(s) for s in sets])
            common = _overlaps(sets)
            linked = common >= threshold * (size[:, None] + size - common) - 1e-9
            np.fill_diagonal(linked, False)
            if group["low"][0].as_py() != group["high"][0].as_py():
                linked &= block[:, None] != block  # the others are another group's
            links = linked.sum(1)
            u, v = _stars(lambda i, rest: linked[i, rest], ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids, u])), pa.array(np.concatenate([ids, v])),
                 pa.array(np.concatenate([links, np.zeros(len(u), np.int64)]))], names=["u", "v", "links"])
    return run


def similar_groups(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: doc_id, text_id, class_id and n_links.

    ``text_id`` is the smallest doc_id with the same words, ``n_links`` the
    number of other texts at least ``threshold`` similar to this one, and
    ``class_id`` the smallest doc_id among all documents that a chain of such
    links or copies connects. A text of fewer than five words is one shingle.
    Documents without words (null, empty or blank) are alone in their class.
    Rows without a doc_id are returned with nulls; repeated rows are copies.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = map_texts(docs, ["doc_id"], _sketch, "w1 long, w2 long, signature binary").checkpoint()
    texts = (sketches.filter("w1 is not null and doc_id is not null").groupBy("w1", "w2")
             .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))

    width = 4 * BAND_VALUES
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * width + 1, F.lit(width)))))
    bands = texts.select("id", band.alias("bucket"))
    # Buckets with the same members need one comparison, not one for each band.
    buckets = (bands.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("h1"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("h2")).filter("size > 1")
        .groupBy("size", "h1", "h2").agg(F.min("bucket").alias("bucket")).select("bucket", "size"))
    members = bands.join(buckets, "bucket").join(texts.select("id", "signature"), "id")
    likely = block_pairs(members, "bucket", F.col("size"), COMPARE_BLOCK // 2, own=False).mapInArrow(
        _compare(threshold, tolerance), "u long, v long")

    clusters = connected_components(likely).select(F.col("node").alias("doc_id"), "component").checkpoint()
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    sets = map_texts(docs.join(clusters.join(sizes, "component"), "doc_id").dropDuplicates(["doc_id"]),
                     ["doc_id", "component", "size"], lambda t: (shingles(t).tobytes(),), "shingles binary")
    links = block_pairs(sets.withColumnRenamed("doc_id", "id"), "component", F.col("size"), VERIFY_BLOCK, own=True) \
        .mapInArrow(_verify(threshold), "u long, v long, links long").checkpoint()

    classes = connected_components(links.filter("u != v"))
    counts = links.groupBy(F.col("u").alias("id")).agg(F.sum("links").alias("links"))
    found = (texts.select("w1", "w2", "id").join(counts, "id", "left")
             .join(classes.withColumnRenamed("node", "id"), "id", "left"))
    return sketches.drop("signature").join(found, ["w1", "w2"], "left").select(
        "doc_id", F.coalesce("id", "doc_id").alias("text_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that a smaller doc_id stands for, and without repeated rows.

    Rows without a doc_id are compared too, and stay if no row with one is like them.
    Where different texts share a doc_id, they stay unless all of them are copies.
    """
    text = F.xxhash64("text")
    # An id made from the text is the same for its copies, and above usual ids.
    made = F.lit(1 << 62) + text.bitwiseAND(F.lit((1 << 62) - 1))
    row_id, row_text = free_name(docs, "_id"), free_name(docs, "_text")
    rows = docs.withColumns({row_id: F.coalesce(F.col("doc_id").cast("long"), made), row_text: text})
    copies = similar_groups(rows.select(F.col(row_id).alias("doc_id"), "text")).groupBy(
        F.col("doc_id").alias(row_id)).agg(F.bool_and(F.col("doc_id") != F.col("class_id")).alias("copy"))
    return (rows.join(copies.filter("copy").select(row_id), row_id, "left_anti")
            .dropDuplicates([row_id, row_text]).select(*docs.columns))
