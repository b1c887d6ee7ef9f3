"""Parallel extraction of API pages into landed page rows.

Each fetch target (source table, workspace, channel) is a chain of page
requests that must run in order: the next request carries the cursor the
previous response returned.  Different targets are independent, so Spark
spreads targets over tasks (``mapInPandas``) and each task walks its
targets' chains one page at a time, never holding more than one response.

A transport is any picklable callable ``transport(request) -> Response``;
it owns the network and credentials, which never appear in rows or logs.
Rate limiting (429) waits ``retry_after`` and repeats the same cursor, and so
does a network failure after a growing pause, up to ``max_retries`` times in one
run.  After that the task hands the target back: its last row has status 429, or
``NO_RESPONSE`` for a network failure, and ``resume_targets`` returns the
request to repeat.  Any other non-200, an unparsable body, ``ok`` not true, an
empty cursor or a cursor seen before ends the chain.  Every response lands as a
row, so the landed table records how each pull ended.

Landing ids are derived from the request and attempt, so a retried task
lands identical rows and the landed table stays de-duplicable by id.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Web API method behind each page table and the key holding its records.
ENDPOINTS = {
    "history_pages": ("conversations.history", "messages"),
    "legacy_pages": ("channels.history", "messages"),
    "channel_pages": ("channels.list", "channels"),
    "user_pages": ("users.list", "members"),
    "team_pages": ("team.info", "team"),
    "emoji_pages": ("emoji.list", "emoji"),
}

# Landed rows handed back to Spark at a time by a fetch task.
CHUNK_ROWS = 16

# Status of the row that lands when the network gave no response at all.
NO_RESPONSE = 0
# Longest pause in seconds between attempts after network failures.
LONGEST_PAUSE = 60.0

TARGET_SCHEMA = "source string, workspace string, channel_id string, page_no int, cursor string"
LANDED_SCHEMA = ("source string, page_id bigint, workspace string, channel_id string, "
                 "page_no int, cursor string, status int, fetched_at timestamp, body string")


@dataclass(frozen=True)
class Request:
    source: str
    workspace: str
    channel_id: str
    page_no: int
    cursor: str
    attempt: int


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None
    retry_after: float = 0.0


class NoResponse(Exception):
    """The transport could not obtain any response."""


def landing_id(req: Request) -> int:
    """Deterministic 63-bit id of one attempt of one request."""
    key = "\x1f".join([req.source, req.workspace, req.channel_id, str(req.page_no),
                       req.cursor, str(req.attempt)])
    return xxhash.xxh64_intdigest(key) & 0x7FFF_FFFF_FFFF_FFFF


def next_cursor(body: str | None) -> str | None:
    """The cursor to request next, or None when the response ends the pull."""
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("ok") is not True:
        return None
    meta = doc.get("response_metadata")
    cursor = meta.get("next_cursor") if isinstance(meta, dict) else None
    return cursor if isinstance(cursor, str) and cursor else None


def walk_target(transport: Callable[[Request], Response], source: str, workspace: str,
                channel_id: str, page_no: int = 0, cursor: str = "",
                max_pages: int | None = None, max_retries: int = 5,
                first_attempt: int = 0, stored: Iterable[str] = (),
                sleep: Callable[[float], None] = time.sleep,
                now: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
                ) -> Iterator[dict]:
    """Follow one target's cursor chain, yielding one landed row per response.

    A resumed pull passes the cursors of its stored pages, which are never
    requested again, and the number of rows that its first request has already,
    so that new rows get new ids.
    """
    seen = {cursor, *stored}
    pages = 0
    attempt, last_attempt = first_attempt, first_attempt + max_retries
    while max_pages is None or pages < max_pages:
        req = Request(source, workspace, channel_id, page_no, cursor, attempt)
        try:
            resp = transport(req)
        except NoResponse:
            if attempt < last_attempt:
                sleep(min(2.0 ** (attempt - last_attempt + max_retries), LONGEST_PAUSE))
                attempt += 1
                continue
            resp = Response(NO_RESPONSE, None)
        yield {"source": source, "page_id": landing_id(req), "workspace": workspace,
               "channel_id": channel_id, "page_no": page_no, "cursor": cursor,
               "status": resp.status, "fetched_at": now(), "body": resp.body}
        if resp.status == 429:
            attempt += 1
            if attempt > last_attempt:
                return
            sleep(max(resp.retry_after, 0.0))
            continue
        if resp.status != 200:
            return
        nxt = next_cursor(resp.body)
        if nxt is None or nxt in seen:
            return
        seen.add(nxt)
        cursor, page_no, pages = nxt, page_no + 1, pages + 1
        attempt, last_attempt = 0, max_retries


def fetch_pages(targets: DataFrame, transport: Callable[[Request], Response],
                partitions: int | None = None, max_pages: int | None = None,
                max_retries: int = 5) -> DataFrame:
    """Fetch every target's pages in parallel; returns landed page rows.

    ``targets`` has (source, workspace, channel_id, page_no, cursor): where
    each chain starts, and for resumed pulls the ``first_attempt`` and ``stored``
    cursors that ``resume_targets`` adds.  ``partitions`` caps how many tasks call the API at
    once, which is how a rate limit per token is respected.  The result is
    lazy and re-fetches on every action, so land it once with a write.
    """
    # Ship this module's code with the task so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = partitions or max(1, targets.sparkSession.sparkContext.defaultParallelism)
    resumed = {"first_attempt": F.lit(0), "stored": F.array().cast("array<string>")}
    for name, default in resumed.items():
        if name not in targets.columns:
            targets = targets.withColumn(name, default)
    spread = targets.select("source", "workspace", "channel_id", "page_no", "cursor", *resumed) \
        .repartition(n, "source", "workspace", "channel_id")

    columns = [c.split()[0] for c in LANDED_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Emit landed rows in small chunks so a long pull never sits in
        # memory as a whole.
        for batch in batches:
            for t in batch.itertuples(index=False):
                chunk = []
                for row in walk_target(transport, t.source, t.workspace, t.channel_id or "",
                                       int(t.page_no), t.cursor or "", max_pages, max_retries,
                                       int(t.first_attempt), t.stored):
                    chunk.append(row)
                    if len(chunk) >= CHUNK_ROWS:
                        yield pd.DataFrame(chunk, columns=columns)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=columns)

    return spread.mapInPandas(run, LANDED_SCHEMA)


def start_targets(spark, workspaces: DataFrame, channels: DataFrame) -> DataFrame:
    """First requests of a full pull: the four workspace listings per workspace
    and the conversation history of every listed channel."""
    per_ws = [workspaces.select(F.lit(s).alias("source"), "workspace",
                                F.lit("").alias("channel_id"))
              for s in ("channel_pages", "user_pages", "team_pages", "emoji_pages")]
    hist = channels.select(F.lit("history_pages").alias("source"), "workspace",
                           F.col("channel_id"))
    out = hist
    for part in per_ws:
        out = out.unionByName(part)
    return out.distinct().select("*", F.lit(0).alias("page_no"), F.lit("").alias("cursor"))


def resume_targets(landed: DataFrame) -> DataFrame:
    """Where an interrupted pull resumes: the request after its last accepted page.

    Targets whose last accepted page still carries a fresh next cursor
    resume at the following page; targets whose last request got no
    status-200 answer repeat that request.  Completed pulls, failed ones
    (ok false, unparsable) and cursor loops are not resumed.  Each target
    carries the cursors of its stored pages, so none of them is fetched again.
    """
    from chatframes.operators.pages import TARGET, pull_outcomes
    outcomes = pull_outcomes(landed)
    last = (landed.groupBy(*TARGET, "page_no").agg(F.first("cursor").alias("cursor")))
    env = landed.filter(F.col("status") == 200)
    from chatframes.functions.json_fields import with_doc
    from chatframes.operators.pages import chosen_pages, envelope_columns
    chosen = chosen_pages(landed)
    last_chosen = (chosen.groupBy(*TARGET).agg(F.max("page_no").alias("page_no"))
                   .join(chosen, TARGET + ["page_no"]))
    last_rows = env.join(last_chosen.select("source", "page_id"), ["source", "page_id"], "left_semi")
    cursors = with_doc(last_rows).select(*TARGET, "page_no", *envelope_columns())
    stopped = (outcomes.filter(F.col("outcome") == "stopped").join(cursors, TARGET)
               .select(*TARGET, (F.col("page_no") + 1).alias("page_no"),
                       F.col("next_cursor").alias("cursor")))
    failed = (outcomes.filter(F.col("outcome") == "http_error")
              .select(*TARGET, F.col("last_page_no").alias("page_no"))
              .join(last, TARGET + ["page_no"]))
    starts = stopped.unionByName(failed.select(*TARGET, "page_no", "cursor"))
    tried = landed.groupBy(*TARGET, "page_no").agg(
        F.countDistinct("page_id").cast("int").alias("first_attempt"))
    stored = env.groupBy(*TARGET).agg(F.sort_array(F.collect_set("cursor")).alias("stored"))
    return (starts.join(tried, TARGET + ["page_no"], "left").join(stored, TARGET, "left")
            .select(*TARGET, "page_no", "cursor",
                    F.coalesce("first_attempt", F.lit(0)).alias("first_attempt"),
                    F.coalesce("stored", F.array().cast("array<string>")).alias("stored")))


# Request timeouts in seconds per page table, and page sizes per request.
TIMEOUTS = {"history_pages": 60, "legacy_pages": 60, "channel_pages": 8, "user_pages": 10,
            "team_pages": 5, "emoji_pages": 3}
PAGE_LIMITS = {"history_pages": 1000, "legacy_pages": 20, "channel_pages": 20, "user_pages": 200}


class HttpTransport:
    """Calls the Web API over HTTPS.

    ``token_for(workspace)`` returns the bearer token of a workspace; it is
    called on the executor and the token is sent only in the Authorization
    header, never in a URL, a row or a log line.  ``opener`` performs one
    request and returns (status, body bytes or None, headers); it defaults
    to ``urllib``.
    """

    def __init__(self, base_url: str, token_for: Callable[[str], str],
                 opener: Callable[[str, dict, float], tuple] | None = None):
        self.base_url = base_url.rstrip("/")
        self.token_for = token_for
        self.opener = opener

    def url(self, req: Request) -> str:
        from urllib.parse import urlencode
        method = ENDPOINTS[req.source][0]
        params = {}
        if req.channel_id:
            params["channel"] = req.channel_id
        if req.cursor:
            params["cursor"] = req.cursor
        if req.source in PAGE_LIMITS:
            params["limit"] = PAGE_LIMITS[req.source]
        query = urlencode(params)
        return f"{self.base_url}/{method}" + (f"?{query}" if query else "")

    @staticmethod
    def _urllib_open(url: str, headers: dict, timeout: float) -> tuple:
        import urllib.error
        import urllib.request
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                return resp.status, resp.read(), dict(resp.headers)
        except urllib.error.HTTPError as err:
            return err.code, err.read() or None, dict(err.headers or {})
        except (urllib.error.URLError, TimeoutError) as err:
            raise NoResponse() from err

    def __call__(self, req: Request) -> Response:
        headers = {"Authorization": f"Bearer {self.token_for(req.workspace)}"}
        opener = self.opener or self._urllib_open
        status, raw, resp_headers = opener(self.url(req), headers, TIMEOUTS[req.source])
        body = raw.decode("utf-8", errors="replace") if raw is not None else None
        retry_after = 0.0
        for key, value in (resp_headers or {}).items():
            if key.lower() == "retry-after":
                try:
                    retry_after = float(value)
                except ValueError:
                    retry_after = 1.0
        return Response(int(status), body, retry_after)
