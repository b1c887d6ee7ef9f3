"""Quality rules from compression: text that shrinks too well or hardly at all.

The ratio of a text's size to its zstandard size says how much it repeats
itself. Boilerplate, lists of one word and copied lines compress far better
than prose; keys, encoded files and noise barely compress. Ratios rise with
length, because a longer text offers more to refer back to, so each length has
its own band. Fixed chunks are judged too, so that a long document can't hide
a large bad part behind a good rest.

UTF-8 spends two or three bytes on a letter of most scripts, and the extra ones
compress well. Letters of alphabets are therefore measured as one byte each, so
that the same bands suit them all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chatframes.llm.text_map import covered, free_name, map_texts, text_bytes, window_hashes, word_hashes


class Band(NamedTuple):
    """Accepted ratios for texts of at least ``min_bytes`` bytes, with one for each letter."""
    min_bytes: int
    lowest: float
    highest: float


# Shorter texts than the first band has room for have no meaningful ratio.
BANDS = (Band(128, 1.0, 2.6), Band(256, 1.15, 2.8), Band(512, 1.25, 3.0), Band(1024, 1.35, 3.3),
         Band(4096, 1.45, 3.8), Band(16384, 1.5, 4.3), Band(65536, 1.5, 5.0))
CHUNK_BYTES = 4096
CHUNK_BAND = Band(CHUNK_BYTES, 1.4, 3.8)
MAX_BAD_CHUNKS = 0.25

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, bad_chunks double, base_failed boolean, kept boolean")

# Classes of bytes: inside a character, white space, symbol, other character.
_KIND = np.full(256, 3, np.uint8)
_KIND[0x80:0xC0] = 0
_KIND[list(b" \t\n\v\f\r")] = 1
_KIND[list(b"#*$%&|<>")] = 2


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """How many words lie in windows of ``size`` words that occur more than once."""
    hashes = window_hashes(word_hashes(words), size)
    order = np.sort(hashes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(hashes, twice))
    windows = [tuple(words[p:p + size]) for p in starts.tolist()]
    counts = Counter(windows)
    same = np.array([counts[w] > 1 for w in windows])
    return int(covered(starts[same], size, len(words)).sum())


def one_byte_letters(text: bytes) -> bytes:
    """The text with one byte for each character below U+3000, as in a code page.

    Beyond ASCII that byte holds the place within 128 neighbouring characters, which is
    where an alphabet lies. Ideographs, syllables and emoji keep their UTF-8 bytes.
    """
    if text.isascii():
        return text
    data = np.frombuffer(text, np.uint8)
    first = np.flatnonzero((data >= 0xC2) & (data <= 0xE2))
    last = first + 1 + (data[first] >= 0xE0)
    first, last = first[last < len(data)], last[last < len(data)]
    short, kept = data.copy(), np.ones(len(data), bool)
    short[last] = 0x80 | (data[last - 1] & 1) << 6 | data[last] & 0x3F
    kept[first] = kept[last - 1] = False
    return short[kept].tobytes()


def _bad_bytes(text: bytes, press: zstandard.ZstdCompressor) -> int:
    """How many bytes lie in chunks outside their band.

    The last chunk reaches back to its full size, and counts for what it adds.
    """
    bad = 0
    for end in range(CHUNK_BYTES, len(text) + CHUNK_BYTES, CHUNK_BYTES) if len(text) >= CHUNK_BYTES else ():
        added = CHUNK_BYTES - max(0, end - len(text))
        end = min(end, len(text))
        ratio = CHUNK_BYTES / len(press.compress(text[end - CHUNK_BYTES:end]))
        if not CHUNK_BAND.lowest <= ratio <= CHUNK_BAND.highest:
            bad += added
    return bad


def judge(text: bytes, bands: tuple[Band, ...] = BANDS) -> tuple:
    """The measures of one text and its verdict, in the order of ``COLUMNS``."""
    words = text.split()
    _, _, symbols, others = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=4).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)

    text = one_byte_letters(text)
    press = zstandard.ZstdCompressor(level=3, write_content_size=False)
    ratio = len(text) / len(press.compress(text))
    bad = _bad_bytes(text, press) / max(1, len(text))
    band = next((b for b in reversed(bands) if len(text) >= b.min_bytes), None)
    in_band = band is None or band.lowest <= ratio <= band.highest
    return (len(words), symbols + others, symbols, len(lines) - len(set(lines)), repeated,
            ratio, bad, base_failed, not base_failed and in_band and bad <= MAX_BAD_CHUNKS)


def compression_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the base measures, the ratios and ``kept``.

    ``ratio`` is that of the whole text and ``bad_chunks`` the share of
    its bytes in chunks outside their band. A null text counts as empty, and an empty or
    short text fails on its word count. Repeated rows give repeated results.
    Other columns are ignored.
    """
    return map_texts(docs, ["doc_id"], judge, COLUMNS)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array([judge(x.as_py())[-1] for x in batch.column(len(names))], pa.bool_())
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], names=names).filter(kept)

    return docs.select("*", text_bytes().alias(free_name(docs, "_text_bytes"))).mapInArrow(run, docs.schema)
