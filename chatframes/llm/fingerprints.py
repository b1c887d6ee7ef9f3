"""Compact fingerprints of documents by one-permutation MinHash.

Every shingle of five words is hashed once. The upper bits of the hash choose
one of 256 bins, and each bin keeps its smallest hash. An empty bin borrows the
value of a full one that it prefers over all others; the preferences are random
but the same for every text, which keeps the chance that two texts agree in a
bin equal to their Jaccard similarity. Only four low-order bits of each value
are stored. Two different values agree in these by chance once in sixteen times, and
the estimate is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.llm.sql_text import let, shingle_hashes, words
from chatframes.session import checkpoint_root

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
FIRST_CHOICES = 6
_BELOW = 56  # bits of a hash below those that choose its bin
_LAST = (1 << _BELOW) - 1


def fingerprint(text: Column) -> Column:
    """128 bytes: the low-order bits of all bins. Null counts as empty text."""
    # The last value of each bin marks it as empty unless another comes first.
    empty = F.array(*[F.lit((b << _BELOW) + _LAST) for b in range(-BINS // 2, BINS // 2)])

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, _BELOW)

    def is_full(value: Column) -> Column:
        return value.bitwiseAND(F.lit(_LAST)) != _LAST

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))

    def favourite(bin_: Column, full: Column) -> Column:
        """The full bin that this one prefers, found among all of them."""
        return F.array_min(F.transform(full, lambda y: F.xxhash64(bin_, bin_of(y)).bitwiseAND(
            F.lit(-1 << 16)).bitwiseOR(y.bitwiseAND(F.lit(0xFFFF)))))

    def borrowed(bin_: Column, bins: Column, full: Column) -> Column:
        """The first full bin in this one's order of preference, hashed anew so that chance agreement stays independent.

        Its first choices are looked up one by one, which finds a full bin soon
        unless the text is short, and then there are few full bins to go through.
        """
        def choice(place: int) -> Column:
            value = F.get(bins, F.pmod(F.xxhash64(bin_, F.lit(place)), F.lit(BINS)).cast("int"))
            return F.when(is_full(value), value)

        donor = F.coalesce(*[choice(place) for place in range(FIRST_CHOICES)], favourite(bin_, full))
        return F.xxhash64(donor.bitwiseAND(F.lit(0xFFFF)), bin_)

    def densified(bins: Column) -> Column:
        return let(F.filter(bins, is_full), lambda full: F.transform(
            bins, lambda x: F.when(is_full(x), x).otherwise(borrowed(bin_of(x), bins, full))))

    ordered = F.sort_array(F.concat(shingle_hashes(words(text), SHINGLE_WORDS), empty))
    bins = let(let(ordered, smallest), densified)
    digits = F.transform(bins, lambda x: F.hex(x.bitwiseAND(F.lit((1 << BITS) - 1))))
    return F.unhex(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts of two fingerprints, from 0 to 1."""
    same = F.zip_with(F.split(F.hex(a), ""), F.split(F.hex(b), ""), lambda x, y: x == y)
    agree = F.size(F.filter(same, lambda x: x)) / BINS
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def _receivers(ids: DataFrame) -> DataFrame:
    """For each doc_id the next larger one and its n_chars; the smallest follows the largest.

    Neighbours are found inside range partitions. Only the first row of each
    partition is needed elsewhere, and those few rows are broadcast.
    """
    rows = ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    row = F.struct("doc_id", "n_chars")
    heads = rows.groupBy("part").agg(F.min(row).alias("head"))
    order = Window.orderBy("part")
    heads = heads.select("part", F.coalesce(F.lead("head").over(order), F.first("head").over(order)).alias("after"))
    following = F.lead(row).over(Window.partitionBy("part").orderBy("doc_id"))
    return rows.join(F.broadcast(heads), "part").select("doc_id", F.coalesce(following, "after").alias("to"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint compares with an edited text and a neighbour.

    The neighbour is the document with the next smaller doc_id, and the largest for the
    smallest. The edited text has the last third of the characters replaced by
    as many from the start of the neighbour's text, or all that it has. Returns
    doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited
    and near_next. Null texts count as empty. A row without a doc_id has an
    empty neighbour; of rows that share one, any may be the neighbour.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text"), fingerprint(F.col("text")).alias("fingerprint"))
    # Both joins below read the same shuffle of texts and fingerprints.
    known = own.filter("doc_id is not null")
    ids = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.length(text)).cast("long").alias("n_chars"))
    third = F.floor(F.length("text") / 3).cast("int")
    # A neighbour sends only the characters that are needed.
    parts = known.join(_receivers(ids), "doc_id").select(
        F.col("to.doc_id").alias("doc_id"), F.col("fingerprint").alias("next"),
        F.substring("text", F.lit(1), F.floor(F.col("to.n_chars") / 3).cast("int")).alias("start"),
    ).dropDuplicates(["doc_id"])
    edited = known.join(parts, "doc_id", "left").unionByName(
        own.filter("doc_id is null"), allowMissingColumns=True).withColumn("edited_text", F.concat(
            F.substring("text", F.lit(1), F.length("text") - third),
            F.substring(F.coalesce("start", F.lit("")), F.lit(1), third)))
    other = F.coalesce("next", fingerprint(F.lit("")))
    return edited.withColumn("edited_fingerprint", fingerprint(F.col("edited_text"))).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), other).alias("near_next"))
