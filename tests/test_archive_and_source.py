"""The published archive, and the Web API read as a data source."""

from __future__ import annotations

import pytest

from chatframes.plans import archive
from chatframes.plans import queries as Q
from chatframes.sources import api_source
from chatframes.sources import fetch as FX

from tests.compare import assert_same_rows, spark_rows
from tests.test_fetch import SCRIPT, FakeApi


def test_archive_holds_what_the_jobs_return(spark, sf0001, scratch_dir, monkeypatch):
    manifest = archive.write_archive(spark, sf0001, scratch_dir)
    rows = spark_rows(manifest, manifest.columns)
    jobs = {"users": Q.user_directory_upsert, "messages": Q.history_messages, "file_share_messages": Q.file_share_messages}
    for name, job in jobs.items():
        assert sum(n for _, table, n in rows if table == name) == job(spark, sf0001).count() > 0, name
    assert sum(n for _, table, n in rows if table == "rejected_pages") == Q.accepted_pages(spark, sf0001).filter("not parsed").count()
    workspaces = {w for w, *_ in rows}
    assert len(rows) == len(archive.TABLES) * len(workspaces)

    # A run that breaks off halfway leaves the published tables as they are.
    before = archive.read_archive(spark, scratch_dir, "users")
    with monkeypatch.context() as broken:
        broken.setattr(archive.L, "legacy_history_load", lambda pages: pages.selectExpr("raise_error('made up') as workspace"))
        with pytest.raises(Exception, match="made up"):
            archive.write_archive(spark, sf0001, scratch_dir)
    assert_same_rows(spark_rows(archive.archive_manifest(spark, scratch_dir), manifest.columns), rows, "after a broken run")

    again = archive.write_archive(spark, sf0001, scratch_dir)
    assert_same_rows(spark_rows(again, manifest.columns), rows, "second run")
    users = archive.read_archive(spark, scratch_dir, "users")
    assert_same_rows(spark_rows(users, users.columns), spark_rows(before, users.columns), "users")


def test_incomplete_archive_is_not_published(spark, sf0001, scratch_dir, monkeypatch):
    write = archive._write

    def lossy(table, folder):
        stored, written = write(table, folder)
        return (stored.filter("pos > 0") if "/messages/" in folder else stored), written

    monkeypatch.setattr(archive, "_write", lossy)
    with pytest.raises(archive.IncompleteTable, match="^messages$"):
        archive.write_archive(spark, sf0001, scratch_dir)
    assert archive.archive_manifest(spark, scratch_dir).isEmpty()


def test_pages_are_read_as_a_format(spark):
    api_source.register(spark, FakeApi(SCRIPT))
    read = spark.read.format("api_pages").option("workspace", "w1").option("maxRetries", 2)
    pages = read.option("channels", "C1, C2").load()
    assert pages.rdd.getNumPartitions() == 2
    got = sorted((r.channel_id, r.page_no, r.cursor, r.status) for r in pages.collect())
    assert got == [("C1", 0, "", 200), ("C1", 1, "c1", 200), ("C1", 1, "c1", 429), ("C1", 2, "c2", 200),
                   ("C2", 0, "", 200), ("C2", 1, "x1", 200)]
    targets = spark.createDataFrame([("history_pages", "w1", c, 0, "") for c in ("C1", "C2")], FX.TARGET_SCHEMA)
    pulled = FX.fetch_pages(targets, FakeApi(SCRIPT), max_retries=2)
    columns = [c for c in pages.columns if c != "fetched_at"]
    assert_same_rows(spark_rows(pages, columns), spark_rows(pulled, columns), "both ways to fetch")
    with pytest.raises(Exception, match="channels"):
        spark.read.format("api_pages").option("workspace", "w1").load().collect()
