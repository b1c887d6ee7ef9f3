"""Token alignment against the tokenizers themselves, whole text by whole text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chatframes.llm import token_alignment
from chatframes.llm.token_alignment import aligned_tokens

SCHEMA = "doc_id long, text string, n_a string"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, found, counts = byte_letters(), [], Counter()
    for text in texts:
        sides = []
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            sides = [[(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)],
                     [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                      for i in b.encode(text)]]
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = []
        links, groups = [], []
        if sides:
            spans = []
            for side in sides:
                at = 0
                spans.append([(i, at, at := at + len(t)) for i, t in side])
            ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
            start = 0
            for end in ends:
                inside = [[s for s in side if start <= s[1] and s[2] <= end] for side in spans]
                groups.append("|".join(",".join(str(i) for i, *_ in side) for side in inside))
                links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
                start = end
        counts.update(links)
        found.append(([len(s) for s in sides] or [0, 0], groups, links))
    most: dict[int, int] = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    return [(*sizes, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for sizes, groups, links in found]


def made_texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["the", "don't", "Überfall", "naïve", "x=1;", "日本語", "😀", "\n", "", "\t", "a\n\nb", "<|endoftext|>", "</s>", "<0x41>",
             "1234567", " ", "ﬁ", "é", "\r\n", "CamelCase", "...", "\x00", "\x1c"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return [*texts, None, "", " ", "  ", "a", " a ", "a▁b", "word " * 3000, "same", "same", "x" * 5000, "a \n b", "\n \n"]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_whole_texts_compared(spark, monkeypatch, small):
    if small:  # many slices, merged two runs at a time
        monkeypatch.setattr(token_alignment, "MERGED_AT_ONCE", 2)
        monkeypatch.setattr(token_alignment, "LINK_RUNS_A_TASK", 2)
    texts = made_texts()
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA).repartition(6)
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(docs).collect()}
    for k, expected in enumerate(plain_alignment(texts)):
        assert got[k] == expected, texts[k]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "one text", None), (1, "one text", None), (None, "one text", None), (2, None, None)]
    got = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in aligned_tokens(spark.createDataFrame(rows, SCHEMA)).collect())
    links = got[0][1]
    assert links > 0 and got == [(0, links, 3 * links), (1, links, 3 * links), (1, links, 3 * links), (2, 0, 0)]
    assert aligned_tokens(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in aligned_tokens(spark.createDataFrame(rows[3:], SCHEMA)).collect()] == [(2, 0, 0, 0, 0, 0, 0, "")]
