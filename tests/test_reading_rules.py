"""Bodies, message times and lists that are almost, but not quite, as expected."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatframes.functions.json_fields import with_doc
from chatframes.functions.times import ts_to_timestamp
from chatframes.operators import activity as A
from chatframes.operators import pages as P
from chatframes.plans import queries as Q
from chatframes.plans import streams
from chatframes.sources.landed import CHANNEL_PAGE_SCHEMA, blocked_set
from chatframes.streaming import jobs as J

from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("body, parsed", [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1} xyz', False), ('{"a":1} {"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":', False), ("[1]", False), ("", False), (None, False)])
def test_only_whole_json_objects_are_parsed(spark, body, parsed):
    row = with_doc(spark.createDataFrame([(body,)], "body string")).select("parsed").first()
    assert row.parsed is parsed


def test_rejected_pages_are_found_with_one_parse(spark, odd_dir):
    landed = Q.pages(spark, odd_dir)
    rejected = P.unparsable_accepted(landed)
    accepted = P.accepted_pages(landed)
    want = [r for r in spark_rows(accepted, accepted.columns) if not r[accepted.columns.index("parsed")]]
    assert want
    assert_same_rows(spark_rows(rejected, accepted.columns), want, "rejected pages")
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1


def test_message_times(spark):
    texts = ["1546300800.000001", "1234567890123", "123.45\n", "1.1234567", "-1.5", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, ts string")
    got = [r.us for r in rows.select("i", F.unix_micros(ts_to_timestamp(F.col("ts"))).alias("us")).orderBy("i").collect()]
    assert got == [1546300800000001, 1234567890123000000, None, None, -1500000, None, None]


def test_blocked_list_is_stripped_of_all_white_space(spark):
    rows = spark.createDataFrame([("\tchannel_join \n",), ("bot_add",), (" bot_add",), (None,)], "subtype string")
    assert blocked_set(rows) == ["bot_add", "channel_join"]


def test_streams_read_a_folder_of_part_files(spark, odd_dir, scratch_dir):
    rows = spark.read.parquet(f"{odd_dir}/history_pages.parquet")
    rows.repartition(3).write.parquet(os.path.join(scratch_dir, "history_pages.parquet"))
    got, want = streams.accepted_pages_stream(spark, scratch_dir), Q.accepted_pages(spark, odd_dir).filter(
        "source = 'history_pages'")
    columns = ["workspace", "channel_id", "page_no", "page_id"]
    assert_same_rows(spark_rows(got, columns), spark_rows(want, columns), "accepted_pages_stream")


def test_counts_of_a_page_that_a_later_arrival_rejects_are_taken_back(spark, scratch_dir):
    # Made-up pages: page 1 repeats the cursor of page 0, which arrives second.
    def page(page_id: int, page_no: int, ts: str) -> tuple:
        body = f'{{"ok":true,"messages":[{{"type":"message","user":"U1","text":"hi","ts":"{ts}"}}]}}'
        return page_id, "w", "C1", page_no, "same", 200, dt.datetime(2019, 1, 7, page_no), body

    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "job")
    pages = [page(2, 1, "1546304400.0"), page(1, 0, "1546300800.0")]
    for row in pages:
        spark.createDataFrame([row], CHANNEL_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        J.start_hourly_messages(J.history_page_stream(spark, landing), root).awaitTermination()
    spark.createDataFrame(pages, CHANNEL_PAGE_SCHEMA).write.parquet(os.path.join(scratch_dir, "history_pages.parquet"))
    want = A.hourly_messages(Q.history(spark, scratch_dir))
    assert want.count() == 1
    assert_same_rows(spark_rows(J.read_counts(spark, root, J.HOURLY_KEY), want.columns),
                     spark_rows(want, want.columns), "hourly counts")
