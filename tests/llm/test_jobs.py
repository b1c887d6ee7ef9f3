"""The corpus jobs over a small folder of tables, against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatframes.llm import compression_quality, jaccard_join, jobs, packing, personal_data, substring_dedup

from tests.llm.test_operators import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PASSAGE = prose(3, 60)

TEXTS = {
    1: " ".join(prose(1, 300)),
    2: " ".join(prose(2, 80) + PASSAGE + prose(6, 40)),
    3: "\t".join(PASSAGE + prose(4, 90)) + "\n",
    4: " ".join(PASSAGE[:49] + prose(5, 30)),
    5: "Ärger & Co. # 1 | *\nsame line\n\nsame line \nsame line\n" + " ".join(prose(7, 8) * 3),
    6: "write to ann.b@mail.example.org or bob@x.y, not a@b; host 10.0.0.255 or 10.0.0.256, 1.2.3.4.5.6.7.8",
    7: "😀 card 4111 1111 1111 1111, 4111-1111-1111-1112; call +49 (30) 123-456 78 or +1 2",
    8: None, 9: "", 10: " \n 　 ", 11: "one", 12: "one", 13: " ".join(prose(8, 20_000)),
    14: " ".join(prose(1, 300)),
}
URLS = ["https://Shop.Example.ORG/es/a?b", "http://example.org/en/10#x", "http://example.org/en/2", "http://a.example.com/de/",
        "http://badexample.com/de/", "example.com/fr/", None, "ftp://example.net", "http://x.com/fr/1?://y.org/", "://"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, u, "<p>text</p>") for i, u in enumerate(URLS)], "page_id long, url string, html string") \
        .write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame([(1, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def words_of(doc: int) -> list[str]:
    return WORD.findall(TEXTS[doc] or "")


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r for r in rows}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_quality(spark, folder):
    got = by_id(jobs.document_quality(spark, folder))
    assert got.keys() == TEXTS.keys()
    for doc, text in TEXTS.items():
        words, seen, copies = words_of(doc), set(), 0
        for line in (text or "").split("\n"):
            copies += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        assert tuple(got[doc])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        copies, repeated), doc
        assert got[doc].base_failed == failed and not (failed and got[doc].kept)


def test_repeated_passages(spark, folder):
    first = {}
    for doc in sorted(TEXTS):
        words = words_of(doc)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    got = by_id(jobs.repeated_passages(spark, folder))
    for doc in TEXTS:
        words = words_of(doc)
        gone = {i + k for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc for k in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(got[doc]) == (doc, len(words), len(gone), sha(kept)), doc
    assert got[3].n_removed == 60 and got[14].n_removed == 300


def luhn(digits: str) -> bool:
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def test_personal_data_spans(spark, folder):
    def digits(text: str) -> str:
        return re.sub(r"\D", "", text)

    rules = {"email": (EMAIL, lambda t: True), "ip": (IP, lambda t: all(int(p) <= 255 for p in t.split("."))),
             "card": (CARD, lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
             "phone": (PHONE, lambda t: 9 <= len(digits(t)) <= 15)}
    got = by_id(jobs.personal_data_spans(spark, folder))
    for doc, text in TEXTS.items():
        spans = [(m.start(), place, kind, m.end()) for place, (kind, (form, fits)) in enumerate(rules.items())
                 for m in form.finditer(text or "") if fits(m.group())]
        counts = Counter(s[2] for s in spans)
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert tuple(got[doc])[1:6] == (*(counts[k] for k in rules), sha(",".join(base))), doc
        assert set(base) <= set(got[doc].spans.split(",")) | {""}
    assert got[6].n_email == 2 and got[7].n_card == 1


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in TEXTS.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            part = ids[at:at + r.length]
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= 1024


def test_document_shards(spark, folder):
    shards = defaultdict(list)
    for doc, r in by_id(jobs.document_shards(spark, folder)).items():
        data = (TEXTS[doc] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[r.shard].append(r.slot)
    assert set(shards) <= set(range(8)) and sum(map(len, shards.values())) == len(TEXTS)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_edited_fingerprints(spark, folder):
    got = by_id(jobs.edited_fingerprints(spark, folder))
    order = sorted(TEXTS, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, other = TEXTS[doc] or "", TEXTS[following] or ""
        cut = len(text) // 3
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), sha(text[:len(text) - cut] + other[:cut])), doc
        assert 0 <= got[doc].near_edited <= 1 and 0 <= got[doc].near_next <= 1
    assert got[1].fingerprint == got[14].fingerprint and got[11].fingerprint == got[12].fingerprint


def test_page_url_verdicts(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    got = by_id(jobs.page_url_verdicts(spark, folder))
    for page, url in enumerate(URLS):
        after = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after).group()
        path = re.match(r"[^?#]*", after[len(host):]).group()
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (got[page].host, got[page].path, got[page].rule) == (host, path, rule), url
        assert got[page].verdict == rules.get(rule, "allow")


SCRIPTS = {"Cyrillic": 0x430, "Arabic": 0x627, "Devanagari": 0x915, "Thai": 0xE01, "Georgian": 0x10D0}


@pytest.mark.parametrize("script", SCRIPTS)
def test_quality_does_not_depend_on_the_script(script):
    # Every letter is replaced by one of the other script, so the texts differ in nothing else.
    letters = {97 + i: SCRIPTS[script] + i for i in range(26)}
    good = [" ".join(prose(seed, size)) for seed, size in enumerate([30, 60, 150, 400, 1500, 9000])]
    copied = [" ".join(prose(seed, 400)[:size] * 40) for seed, size in enumerate([1, 3, 7])]
    listed = ["\n".join(f"{' '.join(prose(1, 7))} {i * 7919 % 1000}" for i in range(90))]
    for text in [*good, *copied, *listed]:
        kept = compression_quality.judge(text.encode())[-1]
        assert compression_quality.judge(text.translate(letters).encode())[-1] == kept == (text in good)


def test_letters_take_one_byte_each():
    short = compression_quality.one_byte_letters
    assert short(b"plain") == b"plain" and short("aéж".encode()) == b"a\xe9\xb6" and short("ก".encode()) == b"\x81"
    assert short("語😀".encode()) == "語😀".encode() and short(b"cut \xe0") == b"cut \xe0"


KEEPING = {"good": compression_quality.keep_good_documents, "one of each": jaccard_join.keep_one_of_each_group,
           "passages": substring_dedup.remove_repeated_passages, "sanitise": personal_data.sanitise}


@pytest.mark.parametrize("name", KEEPING)
def test_columns_of_the_caller_are_kept(spark, folder, name):
    own = ["_id", "_text", "_KEY", "_spans", "_repeats", "_hits", "_group", "_text_bytes", "text_key", "copy"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in own})
    got = KEEPING[name](docs)
    rows = got.collect()
    assert rows and got.columns[:len(docs.columns)] == docs.columns
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in own)


def test_packing_passes_other_columns_on(spark):
    pieces = spark.createDataFrame([(1, 0, 5, 7, "a"), (2, 0, 1020, 8, "b")],
                                   "doc_id long, start long, length long, group_key long, _group string")
    assert {r.doc_id: r._group for r in packing.pack(pieces, 1).select("doc_id", F.col("_group")).collect()} == {1: "a", 2: "b"}
