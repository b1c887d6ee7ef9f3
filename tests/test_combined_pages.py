"""Places of pages in the one list that a pull's pages make up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from chatframes.operators.pages import combined_places


def test_places_follow_the_pull_to_its_end(spark):
    def page(count, cursor="more", **other):
        return json.dumps({"ok": True, "messages": [None] * count, "response_metadata": {"next_cursor": cursor}} | other)

    # Made-up pulls of three channels.
    rows = [(1, "ended", 0, "", 200, page(2)), (1, "ended", 0, "", 200, page(2)), (2, "ended", 2, "b", 200, page(3)),
            (3, "ended", 3, "c", 200, page(1, "")), (4, "ended", 4, "d", 200, page(9)),
            (5, "failed", 0, "", 200, page(4)), (6, "failed", 1, "b", 500, None), (7, "failed", 2, "c", 200, page(1)),
            (8, "odd", 0, "", 200, page(1, messages={"a": 1})), (9, "odd", 1, "b", 200, "{cut off")]
    pages = spark.createDataFrame(rows, "page_id long, channel_id string, page_no int, cursor string, status int, body string")
    pages = pages.select("*", F.lit("history_pages").alias("source"), F.lit("w").alias("workspace"),
                         F.timestamp_seconds("page_id").alias("fetched_at"))
    got = [tuple(r) for r in combined_places(pages).select("page_id", "records", "first_record").orderBy("page_id").collect()]
    assert got == [(1, 2, 0), (2, 3, 2), (3, 1, 5), (5, 4, 0), (8, 0, 0), (9, 0, 0)]
