"""Page-level jobs: envelopes, the accepted page set, pull outcomes and audits.

A fetch target is (source, workspace, channel_id).  Its pull is a chain of
page requests numbered by ``page_no``; a request can be answered several
times (429 then a retry, exact re-landings, later re-fetches).  These jobs
pick one response per request and describe how each pull ended.

The choice of a response only needs a few narrow columns, so it is made on
those columns first; the wide ``body`` column is touched only for the
chosen pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframes.functions.json_fields import bool_at, int_at, string_at, with_doc

TARGET = ["source", "workspace", "channel_id"]
REQUEST = TARGET + ["page_no"]


def envelope_columns() -> list:
    """Envelope fields read from the ``doc``/``parsed`` columns of ``with_doc``."""
    doc = F.col("doc")
    parsed = F.col("parsed")
    return [
        parsed.alias("parsed"),
        F.when(parsed, bool_at(doc, "$.ok")).alias("ok"),
        F.when(parsed, string_at(doc, "$.error")).alias("error"),
        F.when(parsed, string_at(doc, "$.response_metadata.next_cursor")).alias("next_cursor"),
        F.when(parsed, int_at(doc, "$.cache_ts")).alias("cache_ts"),
    ]


def page_envelopes(pages: DataFrame) -> DataFrame:
    """One envelope row per distinct landed response.

    The envelope is projected before de-duplication, so exact re-landings are
    removed on narrow rows and the bodies are never shuffled.
    """
    env = with_doc(pages).select("source", "page_id", "workspace", "channel_id", "page_no",
                                 "status", *envelope_columns())
    env = env.dropDuplicates(["source", "page_id"])
    terminal = ((F.col("status") != 200) | ~F.col("parsed")
                | ~F.coalesce(F.col("ok"), F.lit(False))
                | F.coalesce(F.col("next_cursor") == "", F.lit(True)))
    return env.select(
        "source", "page_id", "workspace", "channel_id", "page_no", "status",
        "parsed", "ok", "error", "next_cursor", "cache_ts",
        terminal.alias("is_terminal"))


def first_responses(pages: DataFrame) -> DataFrame:
    """Per page request, the earliest status-200 response (ties: smallest id), without its body."""
    kept = ["fetched_at", "page_id", "cursor", *[c for c in ("place",) if c in pages.columns]]
    first = (pages.filter(F.col("status") == 200)
             .groupBy(*REQUEST)
             .agg(F.min(F.struct(*kept)).alias("r")))
    return first.select(*REQUEST, *[f"r.{c}" for c in kept])


def chosen_pages(pages: DataFrame) -> DataFrame:
    """Narrow accepted set: (source, workspace, channel_id, page_no, fetched_at, page_id, cursor).

    A chosen page whose non-empty cursor repeats the cursor of a chosen page
    earlier in the same pull is dropped: the fetch stopped on the loop.
    Pages read from files keep their ``place``.
    """
    first = first_responses(pages)
    by_cursor = Window.partitionBy(*TARGET, "cursor")
    return (first
            .withColumn("first_no", F.min("page_no").over(by_cursor))
            .filter((F.col("cursor") == "") | (F.col("page_no") == F.col("first_no")))
            .drop("first_no"))


# Rows of one file are marked in words of 64 bits, so a landing of a billion pages
# takes about half a gigabyte of marks.
WORD = 64
MOST_MARKED_ROWS = 1_000_000_000
# A landing of this size has fewer rows than that, and needn't be counted.
SMALL_LANDING_BYTES = 1 << 30


def _marks_fit(pages: DataFrame) -> bool:
    """Whether marks for all landed rows are small enough to send to every executor."""
    size = pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) <= SMALL_LANDING_BYTES or pages.count() <= MOST_MARKED_ROWS


def rows_of(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The full rows of ``chosen`` pages, each once.

    Pages read from files are found by their place: the chosen rows of each file are
    marked bit by bit, and the marks are joined to the scan where it runs. Bodies
    are then neither shuffled nor compared. Without a place, or with too many
    rows for that, rows are found by their id.
    """
    if "place" not in pages.columns:
        return (pages.join(chosen.select("source", "page_id"), ["source", "page_id"], "left_semi")
                .dropDuplicates(["source", "page_id"]))
    file, row = F.col("place.file"), F.col("place.row")
    word, bit = F.floor(row / WORD), (row % WORD).cast("int")
    marks = chosen.groupBy(file.alias("_file"), word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    if _marks_fit(pages):
        marks = F.broadcast(marks)
    return (pages.join(marks, (file == F.col("_file")) & (word == F.col("_word")))
            .filter(F.getbit("_marks", bit) == 1).select(*pages.columns))


def accepted_page_rows(pages: DataFrame) -> DataFrame:
    """Full rows (body included) of the accepted pages, one per page request."""
    return rows_of(pages.filter(F.col("status") == 200), chosen_pages(pages))


def accepted_pages(pages: DataFrame) -> DataFrame:
    """The single response per page request that every later job reads."""
    rows = accepted_page_rows(pages)
    return with_doc(rows).select(
        "source", "workspace", "channel_id", "page_no", "page_id", "fetched_at", "parsed")


def unparsable_accepted(pages: DataFrame) -> DataFrame:
    """Quarantine: accepted status-200 pages whose body is not a JSON object.

    Spark would move a filter on ``parsed`` below the choice of pages, and parse all landed
    bodies for it. An explode that gives rows for these pages only stays where it is.
    """
    rejected = F.explode(F.when(~F.col("parsed"), F.array(F.lit(True))))
    return accepted_pages(pages).select("*", rejected.alias("_rejected")).drop("_rejected")


def pull_outcomes(pages: DataFrame) -> DataFrame:
    """Per fetch target: responses, retries, accepted pages and how the pull ended."""
    narrow = (pages.select(*TARGET, "page_no", "page_id", "status", "cursor")
              .dropDuplicates(["source", "page_id"]))
    counts = narrow.groupBy(*TARGET).agg(
        F.countDistinct("page_id").alias("responses"),
        F.countDistinct(F.when(F.col("status") == 429, F.col("page_id"))).alias("retries"),
        F.max("page_no").alias("last_page_no"))
    chosen = chosen_pages(pages)
    accepted = chosen.groupBy(*TARGET).agg(F.count(F.lit(1)).alias("accepted"))
    # The first response to the last request tells how the pull ended, also where the page was
    # dropped as a loop. It is the only one of the pull whose body is read.
    last = (counts.select(*TARGET, F.col("last_page_no").alias("page_no"))
            .join(first_responses(pages), REQUEST))
    last_env = page_envelopes(rows_of(pages.filter(F.col("status") == 200), last)).select(
        *TARGET, "page_id", "parsed", "ok", "next_cursor")
    # Does the last page's next cursor name any request cursor of the target?
    cursors = narrow.select(*TARGET, F.col("cursor").alias("next_cursor")).distinct()
    looped = (last_env.filter(F.col("next_cursor") != "")
              .join(cursors, TARGET + ["next_cursor"], "left_semi")
              .select(*TARGET, F.lit(True).alias("loop")))
    outcome = (F.when(F.col("page_id").isNull(), "http_error")
               .when(~F.col("parsed"), "unparsable")
               .when(~F.coalesce(F.col("ok"), F.lit(False)), "not_ok")
               .when(F.coalesce(F.col("loop"), F.lit(False)), "cursor_loop")
               .when(F.coalesce(F.col("next_cursor") != "", F.lit(False)), "stopped")
               .otherwise("complete"))
    result = (counts.join(accepted, TARGET, "left")
              .join(last_env, TARGET, "left")
              .join(looped, TARGET, "left"))
    return result.select(
        *TARGET, "responses", "retries",
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        "last_page_no", outcome.alias("outcome"))


def relanded_pages(pages: DataFrame) -> DataFrame:
    """Page requests answered by more than one status-200 row."""
    digest = F.coalesce(F.sha2(F.col("body"), 256), F.lit(""))
    ok = pages.filter(F.col("status") == 200).select(
        *REQUEST, "page_id", "fetched_at", digest.alias("digest"))
    agg = ok.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("page_id").alias("distinct_ids"),
        (F.min("digest") == F.max("digest")).alias("same_body"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))
    return agg.filter(F.col("copies") > 1).select(
        *REQUEST, "copies", "distinct_ids", "same_body", "first_fetch", "last_fetch")


def error_pages_report(pages: DataFrame) -> DataFrame:
    """Failed and rejected responses per workspace, source and failure kind."""
    env = page_envelopes(pages)
    kind = (F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
            .when(~F.col("parsed"), F.lit("unparsable"))
            .when(~F.coalesce(F.col("ok"), F.lit(False)),
                  F.concat(F.lit("api_error:"), F.coalesce(F.col("error"), F.lit("")))))
    failed = env.select("workspace", "source", "page_id", kind.alias("kind")).filter(
        F.col("kind").isNotNull())
    return failed.groupBy("workspace", "source", "kind").agg(
        F.countDistinct("page_id").alias("pages"))


def fetch_health(pages: DataFrame) -> DataFrame:
    """Landing health per workspace and UTC hour of landing time."""
    from chatframes.functions.times import utc_hour
    rows = with_doc(pages).select(
        "workspace", "page_id", utc_hour(F.col("fetched_at")).alias("window_start"), "status",
        ((F.col("status") == 200) & ~F.col("parsed")).alias("bad"))
    rows = rows.dropDuplicates(["page_id"])
    return rows.groupBy("workspace", "window_start").agg(
        F.countDistinct("page_id").alias("responses"),
        F.countDistinct(F.when(F.col("status") == 429, F.col("page_id"))).alias("rate_limited"),
        F.countDistinct(F.when(F.col("status") >= 500, F.col("page_id"))).alias("server_errors"),
        F.countDistinct(F.when(F.col("bad"), F.col("page_id"))).alias("unparsable"))


def combine_pages(*batches: DataFrame) -> DataFrame:
    """Bag union of page batches of one pull, cut at each target's first
    terminal page (that page included).  Duplicate rows are kept."""
    from functools import reduce
    from pyspark.sql import Window
    union = reduce(lambda a, b: a.unionByName(b), batches)
    env = page_envelopes(union).select(
        "source", "page_id", F.when(F.col("is_terminal") & (F.col("status") != 429),
                                    F.col("page_no")).alias("stop_no"))
    stop = env.join(union.select("source", "page_id", *TARGET).distinct(), ["source", "page_id"]) \
        .groupBy(*TARGET).agg(F.min("stop_no").alias("stop_no"))
    return (union.join(stop, TARGET, "left")
            .filter(F.col("stop_no").isNull() | (F.col("page_no") <= F.col("stop_no")))
            .select(*union.columns))


# Where the pages of each listing hold their records.
PAYLOADS = {"history_pages": "messages", "legacy_pages": "messages",
            "channel_pages": "channels", "user_pages": "members"}


def combined_places(pages: DataFrame) -> DataFrame:
    """Each accepted page's place in the one list that its pull's pages make up.

    A pull ends at its first terminal page, or before its first request without an
    accepted page; later pages are left out.  ``records`` counts the page's
    records of any kind, and ``first_record`` those of all pages before it.
    """
    records = F.coalesce(*[
        F.when(F.col("source") == source, F.size(F.try_variant_get(F.col("doc"), f"$.{key}", "array<variant>")))
        for source, key in PAYLOADS.items()])
    # Bodies become a few narrow columns before anything is shuffled.
    read = (with_doc(pages.filter(F.col("status") == 200))
            .select(*REQUEST, "page_id", F.greatest(F.coalesce(records, F.lit(0)), F.lit(0)).cast("bigint").alias("records"),
                    *envelope_columns())
            .withColumn("goes_on", F.coalesce(F.col("parsed") & F.col("ok") & (F.col("next_cursor") != ""), F.lit(False)))
            .select("source", "page_id", "records", "goes_on").dropDuplicates(["source", "page_id"]))
    kept = chosen_pages(pages).select(*REQUEST, "page_id").join(read, ["source", "page_id"])
    requests = pages.select(*REQUEST).distinct().join(kept, REQUEST, "left")
    pull = Window.partitionBy(*TARGET)
    before = pull.orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.min(F.when(~F.coalesce("goes_on", F.lit(False)), F.col("page_no"))).over(pull)
    return (requests.withColumn("last_no", ended)
            .withColumn("first_record", F.coalesce(F.sum("records").over(before), F.lit(0)).cast("bigint"))
            .filter(F.col("page_id").isNotNull() & (F.col("last_no").isNull() | (F.col("page_no") <= F.col("last_no"))))
            .select(*REQUEST, "page_id", "records", "first_record"))
