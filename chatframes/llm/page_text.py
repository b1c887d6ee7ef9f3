"""Which document a web page holds, told by the text they share."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASIDE = r"(?is)<!--.*?-->|<(script|style|head|nav|header|footer|aside)\b.*?</\1\s*>"


def _letter(name: Column) -> Column:
    """The character that a reference such as ``eacute``, ``#233`` or ``#xE9`` stands for, else null."""
    code = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(
        name.startswith("#"), F.substring(name, 2, 7)).cast("long")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    named = F.create_map(*[F.lit(v) for n, c in name2codepoint.items() if chr(c).isalpha() for v in (n, chr(c))])
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).when(
        ~name.startswith("#"), F.element_at(named, name))


def _decoded(text: Column) -> Column:
    """The text with the letters that its character references stand for."""
    def part(p: Column) -> Column:
        name = F.regexp_extract(p, r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
        return F.when(name == "", p).otherwise(F.concat(
            F.coalesce(_letter(name), F.lit("")), p.substr(F.length(name) + 2, F.length(p))))
    parts = F.split(text, "&")
    return F.when(text.contains("&"), F.concat(parts[0], F.array_join(
        F.transform(F.slice(parts, 2, F.size(parts)), part), ""))).otherwise(text)


def text_hash(text: Column) -> Column:
    """A hash of the letters and digits of a text in lower case; null if it has none."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
    return F.when(letters != "", F.md5(letters))


def page_hashes(html: Column) -> Column:
    """Hashes of a page's main text, with and without its headline."""
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*?)</article\s*>", 1)
    main = F.regexp_replace(F.when(article != "", article).otherwise(html), _ASIDE, " ")
    bodies = F.array(main, F.regexp_replace(main, r"(?is)<h1\b.*?</h1\s*>", " "))
    return F.array_distinct(F.array_compact(F.transform(
        bodies, lambda b: text_hash(_decoded(F.regexp_replace(b, r"<[^>]*>", " "))))))


def labelled_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad) of each page whose text is that of a labelled document.

    ``labels`` has doc_id and ``bad``. Where documents share a text, one bad
    label is enough.
    """
    # Texts are hashed before the join, so that they aren't shuffled. No page has the hash "".
    hashed = docs.select("doc_id", F.coalesce(text_hash(F.col("text")), F.lit("")).alias("hash"))
    known = (hashed.join(labels.filter("bad is not null"), "doc_id")
             .groupBy("hash").agg(F.max("bad").alias("bad")))
    hashes = pages.select("page_id", "url", F.explode(page_hashes(F.col("html"))).alias("hash"))
    return hashes.join(known, "hash").groupBy("page_id", "url").agg(F.max("bad").alias("bad")).select("url", "bad")
