"""Personal data: identifiers by pattern, and terms that give their owners away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. Masking them isn't enough where the words around them occur with
hardly anyone else. The corpus itself tells which ones do: the pointwise
mutual information of an identifier and a nearby term, as a share of the
information in the identifier, is how much of it the term discloses. Terms above
one threshold are generalised to their kind, above a higher one removed.

Most identifiers are in one or two documents, and so are most of the ordinary rare
words around them. The estimate is therefore smoothed by how many different
settings a term has in the identifier's documents. A word written only once
there has one, which is no more than chance gives any rare word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.llm.text_map import free_name, map_texts, text_bytes, window_hashes, word_hashes
from chatframes.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
# Terms this many words before or after an identifier may be tied to it.
CONTEXT_WORDS = 10
# A rare word stands near some identifier by chance. Its setting is the run of this
# many words around it, and each further one makes chance less likely by this factor.
SETTING_WORDS = 5
BY_CHANCE = 0.4
GENERALISE_AT, REMOVE_AT = 0.85, 0.95

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits are tried from the start of their run only; a later start finds nothing more.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W_]+(?:['’-][^\W_]+)*")

SPANS = "array<struct<start:int,end:int,kind:string>>"
_NEAR = "array<struct<entity:string,term:long,settings:int,low:long,high:long>>"
_PLACES = f"array<struct<term:long,spans:{SPANS}>>"
# Slots of the filter that rules out most terms before disclosing ones are looked up.
_SLOTS = 1 << 24


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each identifier in code points, by start and kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _term_hashes(terms: list[str]) -> list[int]:
    return word_hashes([t.lower().encode() for t in terms]).view(np.int64).tolist()


def _free_terms(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The places of all terms outside identifiers, which are masked with what they hold."""
    taken = iter([*found, (len(text) + 1, len(text) + 1, "")])
    at, free = next(taken), []
    for a, b in (m.span() for m in _TERM.finditer(text)):
        while a >= at[1]:
            at = next(taken)
        if b <= at[0]:
            free.append((a, b))
    return free


def _settings(codes: np.ndarray) -> dict[int, tuple[int, int, int]]:
    """For each term of a text, how many different settings it has, and the lowest and highest of them."""
    if not len(codes):
        return {}
    windows = window_hashes(codes, min(SETTING_WORDS, len(codes)))
    middle = np.clip(np.arange(len(codes)) - SETTING_WORDS // 2, 0, len(windows) - 1)
    terms, settings = codes.view(np.int64), windows[middle].view(np.int64)
    order = np.lexsort((settings, terms))
    terms, settings = terms[order], settings[order]
    new = (np.diff(terms, prepend=0) != 0) | (np.diff(settings, prepend=0) != 0)
    new[:1] = True
    terms, settings = terms[new], settings[new]
    _, first, count = np.unique(terms, return_index=True, return_counts=True)
    return dict(zip(terms[first].tolist(), zip(
        count.tolist(), settings[first].tolist(), settings[first + count - 1].tolist())))


def _scan(raw: bytes) -> tuple:
    """A text's identifiers, and the terms near each of them."""
    text = raw.decode()
    found = identifiers(text)
    if not found:
        return [], []
    free = _free_terms(text, found)
    codes = _term_hashes([text[a:b] for a, b in free])
    settings = _settings(np.array(codes, np.int64).view(np.uint64))
    starts, near = [a for a, _ in free], {}
    for a, b, kind in found:
        entity = f"{kind}:{text[a:b].lower()}" if kind == "email" else f"{kind}:{re.sub('[^0-9.]', '', text[a:b])}"
        middle = bisect_left(starts, a)
        near.setdefault(entity, set()).update(codes[max(0, middle - CONTEXT_WORDS):middle + CONTEXT_WORDS])
    return ([{"start": a, "end": b, "kind": k} for a, b, k in found],
            [dict(zip(("entity", "term", "settings", "low", "high"), (e, c, *settings[c]))) for e, cs in near.items() for c in sorted(cs)])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = np.unique(batch.column(0).to_numpy().view(np.uint64) % np.uint64(_SLOTS)).astype("<u4")
        yield pa.RecordBatch.from_arrays([pa.array([slots.tobytes()], pa.binary())], names=["slots"])


def _places(terms: DataFrame) -> Callable[[bytes], tuple]:
    """Finds where a text has any of the terms, and rarely another one that shares a slot."""
    wanted = np.zeros(_SLOTS, bool)
    for row in terms.select("term").mapInArrow(_slots, "slots binary").collect():
        wanted[np.frombuffer(row["slots"], "<u4")] = True

    def scan(raw: bytes) -> tuple:
        if not wanted[_term_array(raw) % np.uint64(_SLOTS)].any():
            return ([],)
        text = raw.decode()
        free = _free_terms(text, identifiers(text))
        places: dict[int, list] = {}
        for code, (a, b) in zip(_term_hashes([text[a:b] for a, b in free]), free):
            if wanted[code % _SLOTS]:
                places.setdefault(code, []).append({"start": a, "end": b, "kind": "term"})
        return ([{"term": c, "spans": s} for c, s in places.items()],)
    return scan


def _document_counts(buckets: int):
    """How many documents have each term, packed by bucket for every batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_term_array(t.as_py())) for t in batch.column(0)]
            terms, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            dealt = (terms % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(dealt, kind="stable")
            dealt, terms, counts = dealt[order], terms[order].astype("<u8"), counts[order].astype("<u4")
            cuts = np.flatnonzero(np.diff(dealt, prepend=-1, append=-1)).tolist()
            pairs = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array([int(dealt[a]) for a, _ in pairs], pa.int32()),
                pa.array([terms[a:b].tobytes() for a, b in pairs], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in pairs], pa.binary())], names=["bucket", "terms", "counts"])
    return run


def _term_array(raw: bytes) -> np.ndarray:
    return word_hashes("\n".join(_TERM.findall(raw.decode())).lower().encode().split(b"\n"))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the packed counts of a task's buckets."""
    terms, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        parts = [np.frombuffer(b"".join(batch.column(k).to_pylist()), t) for k, t in ((1, "<u8"), (2, "<u4"))]
        terms, where = np.unique(np.concatenate([terms, parts[0]]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, parts[1]]), len(terms)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "n_term"])


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``identifiers``, ``terms`` and ``text_key``.

    ``identifiers`` are the spans found by form, ``terms`` those of disclosing
    terms, with the kind ``general`` or ``removed``; both are in code points and
    ordered by start. A term that discloses any identifier is marked wherever it
    occurs, also in documents without the identifier. A null or empty text has
    no spans. Rows are told apart by ``text_key``, a hash of id and
    text, so repeated or missing ids do no harm. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    found = map_texts(keyed, ["doc_id", "text_key"], _scan, f"identifiers {SPANS}, near {_NEAR}").checkpoint()

    pairs = found.select("text_key", F.explode("near").alias("n")).select("text_key", "n.*")
    # Copies of one passage have the same settings, and so count as one.
    together = pairs.dropDuplicates(["text_key", "entity", "term"]).groupBy("entity", "term").agg(
        F.count("*").alias("n_both"), F.sum("settings").alias("settings"),
        F.min("low").alias("low"), F.max("high").alias("high")).filter("low != high")
    entities = (found.select("text_key", F.explode("near.entity").alias("entity")).distinct()
                .groupBy("entity").agg(F.count("*").alias("n_entity")))
    terms = (docs.select(text_bytes().alias("text")).mapInArrow(
        _document_counts(buckets), "bucket int, terms binary, counts binary")
        .repartitionById(buckets, "bucket").mapInArrow(_summed, "term long, n_term long"))

    total = F.lit(float(max(2, found.count())))
    information = F.log2(total / F.col("n_entity"))
    tied = 1 - F.pow(F.lit(BY_CHANCE), F.col("settings") - 1)
    mutual = F.log2(tied * F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    disclosing = (together.join(entities, "entity").join(terms, "term")
                  .withColumn("disclosed", F.when(information > 0, mutual / information))
                  .filter(F.col("disclosed") >= GENERALISE_AT)
                  .groupBy("term").agg(F.max("disclosed").alias("disclosed")).checkpoint())
    places = map_texts(keyed, ["text_key"], _places(disclosing), f"places {_PLACES}").filter(
        F.size("places") > 0).dropDuplicates(["text_key"]).select("text_key", F.explode("places").alias("p"))
    kind = F.when(F.col("disclosed") >= REMOVE_AT, "removed").otherwise("general")
    marked = (places.select("text_key", "p.*").join(disclosing, "term")
              .select("text_key", F.transform("spans", lambda s: F.struct(
                  s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"))).alias("spans"))
              .groupBy("text_key").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("terms")))
    return found.join(marked, "text_key", "left").select(
        "doc_id", "identifiers", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"), "text_key")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: str, spans: list[dict]) -> str:
    """The text with identifiers and general terms named by kind, and others left out."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] < at:
            at = max(at, span["end"])
            continue
        parts.append(text[at:span["start"]])
        at = span["end"]
        if span["kind"] != "removed":
            term = text[span["start"]:at]
            general = "number" if term.isdigit() else "name" if term[:1].isupper() else "word"
            parts.append(f"[{general if span['kind'] == 'general' else span['kind']}]")
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers masked and disclosing terms generalised or removed.

    Texts without personal data are unchanged; null texts stay null.
    """
    key, found = free_name(docs, "_key"), free_name(docs, "_spans")
    spans = personal_data(docs).select(F.col("text_key").alias(key), F.concat("identifiers", "terms").alias(found)).filter(
        F.size(found) > 0).dropDuplicates([key])
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(t, s) if s else t for t, s in zip(
                batch.column(at).to_pylist(), batch.column(len(names)).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:-1]], names=names)

    return (docs.withColumn(key, F.xxhash64("doc_id", "text")).join(spans, key, "left")
            .select(*names, found).mapInArrow(run, docs.schema))
