"""Team details and custom emoji per workspace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions import json_fields as J
from chatframes.operators.graph import connected_components
from chatframes.operators.pages import accepted_page_rows
from chatframes.operators.records import first_failure
from chatframes.session import checkpoint_root

TEAM_FIELDS = ["name", "domain", "email_domain"]


def _first_parsed_doc(pages: DataFrame, source: str, columns: dict[str, Column]) -> DataFrame:
    """Per workspace, derived columns of the accepted parsed page with the
    smallest page number.  Only the narrow derived columns are aggregated."""
    rows = accepted_page_rows(pages.filter(F.col("source") == source))
    parsed = J.with_doc(rows).select("workspace", "page_no", "doc", "parsed")
    derived = parsed.select(
        "workspace", "parsed", "page_no", *[c.alias(n) for n, c in columns.items()])
    first = derived.groupBy("workspace").agg(
        F.min(F.when(F.col("parsed"), F.struct("page_no", *columns.keys()))).alias("_f"))
    return first.select("workspace", *[f"_f.{n}" for n in columns])


def _team_columns() -> dict[str, Column]:
    return {
        "team_id": J.string_at(F.col("doc"), "$.team.id"),
        **{f: J.string_at(F.col("doc"), f"$.team.{f}") for f in TEAM_FIELDS},
        "image_132": J.string_at(F.col("doc"), "$.team.icon.image_132"),
    }


def _emoji_columns() -> dict[str, Column]:
    entries = J.map_at(F.col("doc"), "$.emoji")
    return {
        "emoji_ok": F.coalesce(J.all_strings(F.map_values(entries)), F.lit(False)),
        "emoji_count": F.size(entries).cast("int"),
    }


def _workspaces(pages: DataFrame, source: str) -> DataFrame:
    return pages.filter(F.col("source") == source).select("workspace").distinct()


def team_ids(pages: DataFrame) -> DataFrame:
    """Team id of each workspace with a team response, "" when it has none."""
    team = _first_parsed_doc(pages, "team_pages", _team_columns())
    return _workspaces(pages, "team_pages").join(team, "workspace", "left").select(
        "workspace", F.coalesce("team_id", F.lit("")).alias("team_id"))


def team_details_load(pages: DataFrame) -> DataFrame:
    """Team record merged with its emoji list, or the first failing field."""
    team = _first_parsed_doc(pages, "team_pages", _team_columns())
    emoji = _first_parsed_doc(pages, "emoji_pages", _emoji_columns())
    rows = (_workspaces(pages, "team_pages")
            .join(team, "workspace", "left").join(emoji, "workspace", "left"))
    error = first_failure([
        ("team.id", F.col("team_id").isNotNull()),
        *[(f"team.{f}", F.col(f).isNotNull()) for f in TEAM_FIELDS],
        ("team.icon.image_132", F.col("image_132").isNotNull()),
        ("emoji", F.col("emoji_ok")),
    ])
    rows = rows.withColumn("error", error)
    ok = F.col("error").isNull()
    return rows.select(
        "workspace", F.coalesce("team_id", F.lit("")).alias("team_id"),
        *[F.when(ok, F.col(f)).alias(f) for f in TEAM_FIELDS + ["image_132"]],
        F.when(ok, F.col("emoji_count")).alias("emoji_count"), "error")


def workspace_emoji(pages: DataFrame) -> DataFrame:
    """Custom emoji as (workspace, name, image); aliases stay as written.

    A workspace whose emoji object holds any non-string value gives no rows.
    """
    rows = accepted_page_rows(pages.filter(F.col("source") == "emoji_pages"))
    maps = J.with_doc(rows).select("workspace", J.map_at(F.col("doc"), "$.emoji").alias("m"),
                                   "parsed")
    usable = F.col("parsed") & F.coalesce(J.all_strings(F.map_values("m")), F.lit(False))
    return (maps.select("workspace", F.explode(F.when(usable, F.col("m"))).alias("name", "v"))
            .select("workspace", "name", F.try_variant_get("v", "$", "string").alias("image")))


ALIAS_PREFIX = "alias:"


def _alias_target(value: Column) -> Column:
    return F.when(value.startswith(ALIAS_PREFIX),
                  F.substring(value, len(ALIAS_PREFIX) + 1, 1 << 30))


_ENTRY = ["workspace", "name"]


def _followed(steps: DataFrame) -> DataFrame:
    """Follow every pending step to an end, or long enough to be inside a cycle.

    ``steps`` has workspace, name, at, hops, status and image: the name reached after
    so many moves, and how the chain ends there, null while it goes on. Each round
    doubles the moves, as a name takes over what the name it reached has found.
    Chains only pass names that were pending at first. One that goes on after more moves than
    there were of them is on its way around a cycle.
    """
    moves, most = 1, None
    while True:
        steps = steps.checkpoint()
        pending = steps.filter("status is null").groupBy("workspace").count().agg(F.max("count")).first()[0] or 0
        most = pending if most is None else most
        if not pending or moves > most:
            return steps
        ahead = steps.select("workspace", F.col("name").alias("at"), F.struct("at", "hops", "status", "image").alias("next"))
        on = steps.filter("status is null").join(ahead, ["workspace", "at"]).select(
            *_ENTRY, "next.at", (F.col("hops") + F.col("next.hops")).alias("hops"), "next.status", "next.image")
        steps = steps.filter("status is not null").unionByName(on)
        moves *= 2


def emoji_alias_resolution(emoji: DataFrame) -> DataFrame:
    """Follow alias chains to their final image, flagging external targets and cycles.

    All chains are followed at once by pointer doubling, so a chain of a thousand aliases
    takes ten rounds. A chain that ends in a cycle is counted up to the first name met again.
    """
    checkpoint_root(emoji.sparkSession)
    target = _alias_target(F.col("image"))
    ends = emoji.select("workspace", F.col("name").alias("at"), F.struct("image", target.isNotNull().alias("goes_on")).alias("end"))
    first = (emoji.filter(target.isNotNull()).select(*_ENTRY, target.alias("at")).join(ends, ["workspace", "at"], "left")
             .select(*_ENTRY, "at", F.lit(1).alias("hops"),
                     F.when(F.col("end").isNull(), "external").when(~F.col("end.goes_on"), "alias").alias("status"),
                     F.when(~F.col("end.goes_on"), F.col("end.image")).alias("image"))).checkpoint()
    steps = _followed(first)
    straight = emoji.filter(target.isNull()).select(
        *_ENTRY, F.col("name").alias("at"), F.lit(0).alias("hops"), F.lit("image").alias("status"), "image")
    found = straight.unionByName(steps.filter("status is not null"))

    around = steps.filter("status is null")
    if not around.isEmpty():
        # Where such chains are now are exactly the names on cycles.
        cycles = around.select("workspace", F.col("at").alias("name")).distinct()
        lost = first.join(around.select(*_ENTRY), _ENTRY, "left_semi")
        links = lost.join(cycles, _ENTRY, "left_semi").select("workspace", F.col("name").alias("u"), F.col("at").alias("v"))
        ring = connected_components(links.filter("u != v"), ("workspace",))
        length = ring.join(ring.groupBy("workspace", "component").agg(F.count("*").cast("int").alias("length")),
                           ["workspace", "component"]).select("workspace", F.col("node").alias("at"), "length")
        on_cycle = cycles.select(*_ENTRY, F.col("name").alias("at"), F.lit(0).alias("hops"), F.lit("cycle").alias("status"),
                                 F.lit(None).cast("string").alias("image"))
        entered = _followed(on_cycle.unionByName(lost.join(cycles, _ENTRY, "left_anti")))
        found = found.unionByName(entered.join(length, ["workspace", "at"], "left").select(
            *_ENTRY, "at", (F.col("hops") + F.coalesce("length", F.lit(1))).alias("hops"), "status", "image"))
    return found.select(*_ENTRY, "status", F.col("hops").cast("int").alias("hops"), F.col("at").alias("target_name"), "image")
