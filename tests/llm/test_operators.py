"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatframes.llm import (
    compression_quality, fingerprints, jaccard_join, license_scan, packing, page_text, personal_data, pieces,
    sharding, substring_dedup, url_rules)

SCHEMA = "doc_id long, text string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    base, other, passage = prose(1, 200), prose(2, 300), prose(3, 70)
    near = [*base[:100], "changed", *base[101:]]
    return {1: " ".join(base), 2: " ".join(near), 3: "\n".join(base), 4: " ".join(other[:90] + passage + other[90:]),
            5: " ".join(prose(4, 120) + passage), 6: " ".join(passage[:49]), 7: None, 8: "", 9: " \n ", 10: "one",
            11: "one", 12: "same " * 400, 13: " ".join(passage * 2), 14: "ein Wört  ▁ 😀 <|endoftext|>  end ",
            15: " ".join(prose(5, 30_000))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3).cache()


def test_quality_measures_and_verdicts(spark):
    noise = base64.b64encode(np.random.default_rng(0).bytes(6000)).decode()
    rows = [(1, " ".join(prose(1, 400))), (2, "spam words " * 300), (3, " ".join(noise[i:i + 60] for i in range(0, 8000, 60))),
            (4, "a b\n\na b\nc # d | e"), (5, None)]
    got = {r.doc_id: r for r in compression_quality.compression_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert not got[3].base_failed and got[3].ratio < 1.5
    assert got[2].n_repeat_words == 600
    assert (got[4].n_words, got[4].word_chars, got[4].n_symbols, got[4].n_dup_lines) == (9, 9, 2, 1)


def test_a_bad_part_counts_wherever_it_stands():
    # Made-up noise in the form of an encoded file.
    noise = base64.b64encode(np.random.default_rng(0).bytes(3000))
    noise = b" ".join(noise[i:i + 60] for i in range(0, 4000, 60))[:4000]
    good = " ".join(prose(1, 2000)).encode()[:4000]
    for text in (noise + good, good + noise):
        assert compression_quality.judge(text)[6] > 0.4 and not compression_quality.judge(text)[-1]
    assert compression_quality.judge(good + good[::-1])[6] == 0


def without_earlier_passages(texts: dict, size: int) -> dict[int, list[str]]:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first: dict = {}
    for d in sorted(words):
        for p in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][p:p + size]), d)
    kept = {}
    for d, w in words.items():
        gone = {q for p in range(len(w) - size + 1) if first[tuple(w[p:p + size])] < d for q in range(p, p + size)}
        kept[d] = [x for q, x in enumerate(w) if q not in gone]
    return kept


@pytest.mark.parametrize("size", [50, 7])
def test_passage_removal_equals_a_plain_search(docs, texts, size):
    got = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
           for r in substring_dedup.remove_repeated_passages(docs, size).collect()}
    assert got == without_earlier_passages(texts, size)


def test_similar_groups_equal_a_plain_comparison(docs, texts):
    sets = {}
    for d, t in texts.items():
        if w := (t or "").encode().split():
            sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    got = {r.doc_id: r for r in jaccard_join.similar_groups(docs).collect()}
    assert len(got) == len(texts)
    for a in sets:
        for b in sets:
            alike = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
            assert (got[a].class_id == got[b].class_id) == alike, (a, b)
    assert (got[1].n_links, got[2].n_links, got[3].n_links, got[3].text_id) == (1, 1, 1, 1)
    assert [got[d].class_id for d in (7, 8, 9)] == [7, 8, 9]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARE_BLOCK", 8)
    monkeypatch.setattr(jaccard_join, "VERIFY_BLOCK", 3)
    base = prose(9, 300)
    rows = [(i, " ".join(base[:10 * i] + ["new"] + base[10 * i + 1:])) for i in range(20)]
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 19)}


def test_repeated_rows_and_copies_without_id_are_kept_once(spark):
    a, b, c, d = (" ".join(prose(seed, 60)) for seed in (20, 21, 22, 23))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (4, c), (2, a)]
    got = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, a), (0, b), (3, c), (3, d)])


def test_pruning_bound():
    assert jaccard_join.least_matches(16) <= 5
    assert 70 <= jaccard_join.least_matches(128) <= 102 * 0.85


def test_identifiers():
    text = "a@b.co x@y 1.2.3.4 1.2.3.999, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 +12"
    assert [(text[a:b], k) for a, b, k in personal_data.identifiers(text)] == [
        ("a@b.co", "email"), ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    assert personal_data.identifiers("7" * 50_000 + "@" + "." * 50_000) == []


def test_terms_that_disclose_an_identifier_are_marked(spark):
    # Made-up people: "zorblat" is only ever written next to one address.
    rows = [(i, f"the {w} note zorblat wrote jo@mail.example to the {w} team") for i, w in enumerate(prose(3, 5))]
    rows += [(100 + i, "the note to the team wrote " + " ".join(prose(i, 9))) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    start = rows[0][1].index("zorblat")
    assert [(s.start, s.end, s.kind) for s in got[0].terms] == [(start, start + 7, "removed")]
    assert not got[100].terms and not got[100].identifiers
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "zorblat" not in clean[0] and "wrote [email] to" in clean[0]
    assert clean[100] == rows[5][1]


def test_terms_of_identifiers_in_one_or_two_documents(spark):
    # Made-up people: "quibbor" is written twice in the only text with an address, "zorblat" in two texts.
    common = prose(7, 40)
    def text(seed: int, middle: str) -> str:
        return " ".join([*random.Random(seed).choices(common, k=15), middle, *random.Random(-seed - 9).choices(common, k=15)])
    rows = [(1, text(1, "quibbor at al@mail.example") + " as quibbor said rareone"), (2, text(2, "zorblat raretwo jo@mail.example")),
            (3, text(3, "rarethree jo@mail.example zorblat")), (4, text(4, "rarecopy di@mail.example")),
            (5, text(4, "rarecopy di@mail.example"))]
    rows += [(i, text(i, f"rare{i}")) for i in range(10, 400)]
    marked = {(r.doc_id, rows[r.doc_id - 1][1][s.start:s.end])
              for r in personal_data.personal_data(spark.createDataFrame(rows, SCHEMA)).collect() for s in r.terms}
    assert marked == {(1, "quibbor"), (2, "zorblat"), (3, "zorblat")}


def test_disclosing_terms_are_marked_in_all_documents(spark):
    # Made-up people: "zorblat" also stands far from the address, and in a text without it.
    far = " ".join(["the note"] * 20)
    rows = [(i, f"{w} zorblat jo@mail.example {w}") for i, w in enumerate(prose(3, 9))]
    rows += [(10, f"Zorblat {far} jo@mail.example"), (11, "only zorblat here")]
    rows += [(100 + i, " ".join(prose(i, 9))) for i in range(900)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not [d for d, t in clean.items() if "zorblat" in t.lower()]
    assert clean[100] == rows[11][1]


def test_long_directories_stay_linear():
    # A made-up contact list: each line has the same labels and another address.
    text = "\n".join(f"Name n{i}, e-mail u{i}@mail.example" for i in range(300))
    found, near = personal_data._scan(text.encode())
    assert len(found) == 300
    assert sum(len(str(n)) for n in near) < 100 * len(text)


def test_packed_tokens_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, places = {}, {}
    for r in packing.pack_documents(docs).orderBy("doc_id", "start").collect():
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == {d: [*model.encode(t or "", add_special_tokens=False).ids, 0] for d, t in texts.items()}
    for row in places.values():
        row.sort()
        assert [a for a, _ in row] == np.cumsum([0, *(n for _, n in row)])[:-1].tolist() and sum(row[-1]) <= 1024


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    bins, room = [0] * 300, []
    for k in np.argsort(-lengths, kind="stable"):
        fit = next((b for b, left in enumerate(room) if left >= lengths[k]), len(room))
        room += [100] * (fit == len(room))
        room[fit] -= lengths[k]
        bins[k] = fit
    assert packing.first_fit_decreasing(lengths, 100)[0].tolist() == bins


def test_shards_are_contiguous_and_balanced(spark):
    draw = random.Random(4)
    rows = [(i, draw.randint(1, 99)) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, size long").repartition(7, "size")
    got = sorted(sharding.balanced_shards(df, ["doc_id"], "size", 8).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, seen = Counter(), Counter()
    for r in got:
        assert r.slot == seen[r.shard]
        seen[r.shard] += 1
        total[r.shard] += r.size
    assert max(total.values()) - min(total.values()) < 200 and len(total) == 8


def test_fingerprints_estimate_similarity(docs, texts):
    def sets(text: str) -> set:
        w = re.split(r"[\x20\x09-\x0D]+", text.strip(" \t\n\v\f\r"))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    order = sorted(texts, reverse=True)
    for r in fingerprints.edited_likeness(docs).collect():
        text, near = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        edited = text[:len(text) - len(text) // 3] + near[:len(text) // 3]
        assert r.edited_text == edited and r.n_chars == len(text)
        for value, other in ((r.near_edited, edited), (r.near_next, near)):
            a, b = sets(text), sets(other)
            assert abs(value - len(a & b) / len(a | b)) < 0.15, r.doc_id


def test_license_notices(spark):
    words = prose(8, 300)
    rows = [(i, " ".join(words[:10 * i]) + f"\n{notice}.\n" + " ".join(words[10 * i:]))
            for i, notice in enumerate(license_scan.NOTICES.values())]
    rows += [(50, " ".join(words)), (51, "released under the sea"), (52, None), (53, "")]
    got = {(r.doc_id, r.license) for r in license_scan.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    exact = set(enumerate(license_scan.NOTICES))
    assert exact <= got
    assert {d for d, _ in got} == {d for d, _ in exact}


def test_full_licences_and_their_versions(spark):
    texts = dict(license_scan.full_texts())
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    words = " ".join(prose(8, 300))
    cases = [({name}, f"{words}\n{text}\n{words}") for name, text in texts.items()] + [
        ({"GPL-2.0"}, gnu.format(2)), ({"GPL-3.0"}, words + gnu.format(3)),
        ({"GPL-2.0"}, "This work is licensed under the GNU General Public License, version 2."),
        ({"GPL-2.0", "LGPL-2.1"}, texts["GPL-2.0"] + texts["LGPL-2.1"]),
        ({"MIT", "ISC"}, texts["ISC"] + words + texts["MIT"])]
    got = {i: set() for i in range(len(cases))}
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], SCHEMA)
    for r in license_scan.license_notices(docs).collect():
        got[r.doc_id].add(r.license)
    assert [(names, got[i]) for i, (names, _) in enumerate(cases) if got[i] != names] == []


def test_pages_are_labelled_through_their_text(spark):
    docs = spark.createDataFrame(
        [(5, "Café Ж & more.\nSecond line"), (6, "Other text"), (1, "unrelated"), (7, None)], SCHEMA)
    labels = spark.createDataFrame([(5, True), (6, False), (1, False), (7, True)], "doc_id long, bad boolean")
    article = "<h1>Title</h1><p>Caf&eacute; &#1046; &amp; <b>mo</b>re.<p>Second&nbsp;line"
    pages = spark.createDataFrame([
        (1, "http://a/", f"<head><title>x</title></head><nav>menu</nav><article>{article}</article>"),
        (2, "http://b/", "<body><script>x</script><h1>Other</h1> text</body>"),
        (5, "http://c/", "<p>new</p>"), (6, "http://d/", None)], "page_id long, url string, html string")
    got = {tuple(r) for r in page_text.labelled_pages(pages, docs, labels).collect()}
    assert got == {("http://a/", True), ("http://b/", False)}


def test_url_rules_fixed_and_mined(spark):
    bad = [f"http://casino{i % 3}.example.net/win/{i}" for i in range(60)]
    good = [f"http://site{i % 7}.example.net/read/{i}" for i in range(120)]
    labelled = spark.createDataFrame([(u, True) for u in bad] + [(u, False) for u in good] + [(None, None)],
                                     "url string, bad boolean")
    urls = ["http://NEW.net/win/1", "http://new.net/read/1", "https://a.Example.org/en/12?x", "http://xorg/en",
            "http://org", "b.example.org/es/", None, "http://m.com/de/"]
    got = {r.page_id: r for r in url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled).collect()}
    assert [got[i].verdict for i in range(8)] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert [got[i].rule for i in range(8)] == [None, None, "example.org/en/1", None, None, None, None, "com/de/"]
    assert (got[2].host, got[2].path, got[5].host) == ("a.example.org", "/en/12", "")


def test_a_bad_site_is_found_among_many_good_pages(spark):
    def pages(host: str, count: int, bad: bool):
        url = F.concat(F.lit(f"http://{host}/read/"), "id")
        return spark.range(count).select(url.alias("url"), F.lit(bad).alias("bad"))

    labelled = pages("good.example.net", 70_000, False).union(pages("casino.example.net", 30, True)).union(
        pages("casino.example.net", 5, False)).union(pages("rare.example.net", 19, True))
    found = {frozenset(r["items"]): r.confidence for r in url_rules.mine_rules(labelled)[0].collect()}
    assert found == {frozenset(["host:casino"]): pytest.approx(30 / 35)}


def test_pages_that_share_a_long_path_give_few_rules(spark):
    path = "/".join(f"part{i}" for i in range(30))
    # Alone, neither the path nor the host marks bad pages; together they do.
    pages = [(f"http://shop.net/{path}/{i}", True) for i in range(20)] + [
        (f"http://other.net/{path}/{i}", False) for i in range(30)] + [(f"http://shop.net/{i}", False) for i in range(30)]
    labelled = spark.createDataFrame(pages, "url string, bad boolean")
    rules, items = url_rules.mine_rules(labelled)
    assert 1 <= rules.count() <= 4 and items.count() == 32
    urls = [f"http://shop.net/{path}/x", "http://shop.net/part7", f"http://other.net/{path}", "http://shop.net/x"]
    judged = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled)
    assert {r.page_id: r.verdict for r in judged.collect()} == {0: "block", 1: "block", 2: "allow", 3: "allow"}


def test_url_rules_of_odd_tables(spark):
    labelled = spark.createDataFrame([("http://a.net/x", True)] * 25 + [(None, True), ("http://b.net/", None)], "url string, bad boolean")
    # Columns that the operator also uses inside, and a repeated row.
    pages = spark.createDataFrame([(1, "http://a.net/x", "k"), (1, "http://a.net/x", "k"), (2, None, None)],
                                  "page_id long, url string, key string").withColumns(
        {c: F.col("key") for c in ("found", "tokens", "host", "path", "fixed", "confidence", "item")})
    assert sorted((r.page_id, r.verdict) for r in url_rules.judge_urls(pages, labelled).collect()) == [
        (1, "block"), (1, "block"), (2, "allow")]
    assert url_rules.judge_urls(pages.limit(0), labelled).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, labelled.limit(0)).collect()} == {"allow"}


def best_score(model: pieces.PieceModel, chunk: bytes) -> float:
    scores = {model.bytes[i]: model.scores[i] for i in model.bytes if i < len(model.scores) and model.scores[i] > -np.inf}
    text, best = chunk.decode(), [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[start] + scores.get(text[start:end].encode(),
                                                 model.fallback if end == start + 1 else -np.inf) for start in range(end)))
    return best[-1]


def test_best_pieces_and_round_trip(docs, texts):
    vocabulary = {i: (p, s) for i, (p, s) in enumerate([
        ("▁", -4.0), ("▁on", -2.0), ("▁▁", -3.0), ("e", -3.0), ("ne", -2.5), ("n", -4.0), ("o", -4.1), ("same", -1.0), ("ö", -5.0)])}
    model = pieces.PieceModel(vocabulary, list(range(100, 356)))
    for chunk in (b" one", b"  one", b" nonene", " öne€".encode(), b" samesam"):
        ids = model.encode_chunks([b" x", chunk])[1].tolist()
        unknown = sum(len(c.encode()) for c in chunk.decode() if c in "€sam") if any(i >= 100 for i in ids) else 0
        score = sum(model.scores[i] for i in ids if i < 100)
        fallbacks = len(b"".join(model.bytes[i] for i in ids if i >= 100).decode())
        assert score + fallbacks * model.fallback == pytest.approx(best_score(model, chunk)), unknown
    for chosen in (model, None):
        back = pieces.decode(pieces.encode(docs, chosen), chosen)
        assert {r.doc_id: r.text for r in back.collect()} == {d: t or "" for d, t in texts.items()}


def test_long_text_without_spaces_is_split_quickly():
    """All places of a text are matched with pieces at once, so few steps are left for each character."""
    model, start = pieces._model(None), time.process_time()
    ids = model.encode_chunks([b" " + b"international" * 12_000])[0]
    assert time.process_time() - start < 10
    assert b"".join(model.bytes[i] for i in ids.tolist()) == b" " + b"international" * 12_000


OPERATORS = {
    "quality": compression_quality.compression_verdicts, "good": compression_quality.keep_good_documents,
    "passages": substring_dedup.remove_repeated_passages, "similar": jaccard_join.similar_groups,
    "one of each": jaccard_join.keep_one_of_each_group, "personal": personal_data.personal_data,
    "sanitise": personal_data.sanitise, "pack": packing.pack_documents, "fingerprints": fingerprints.edited_likeness,
    "licences": license_scan.license_notices, "pieces": lambda d: pieces.decode(pieces.encode(d)),
    "shards": lambda d: sharding.balanced_shards(d, ["doc_id"], "size", 3)}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    rows = [(None, None), (None, "one two"), (1, " ".join(prose(1, 60))), (1, " ".join(prose(1, 60))), (2, None), (3, "")]
    odd = spark.createDataFrame(rows, SCHEMA).withColumns({
        c: F.lit(1) for c in ("part", "shard", "size", "id", "bucket", "n_words", "kept", "ids", "start", "component")})
    got = OPERATORS[name](odd).collect()
    if name not in ("good", "licences", "one of each"):
        assert len(got) == len(rows)
    assert OPERATORS[name](odd.filter("doc_id = 99")).collect() == []


def test_pipeline_stages_keep_the_columns_of_documents(spark, texts):
    docs = spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in texts.items()],
                                 SCHEMA + ", lang string, source string, n_chars long")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "").cache()
        assert left.columns == docs.columns
    kept = {r.doc_id: r for r in left.collect()}
    assert {1, 4, 5} <= set(kept) and not {2, 3, 7, 8, 9, 10, 12} & set(kept)
    assert kept[5].text.split() == prose(4, 120) and kept[5].n_chars == len(kept[5].text)
    assert hashlib.sha256(kept[1].text.encode()).digest() == hashlib.sha256(texts[1].encode()).digest()
    assert corpus_pipeline.STAGES[-1][1](spark, left, "").count() >= len(kept)
