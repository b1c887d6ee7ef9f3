"""Readable transcripts: names in place of ids, and lines numbered by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.functions.mentions import MENTION_PATTERN, mention_ids
from chatframes.functions.times import MICROS_PER_HOUR
from chatframes.operators import messages as M

CHANNEL = ["workspace", "channel_id"]


def display_names(users: DataFrame) -> DataFrame:
    """The name to show for each (workspace, id) of the user directory."""
    named = F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c in ("display_name", "real_name", "name")], F.lit(""))
    return users.select("workspace", "id", named.alias("shown"))


def _parts(messages: DataFrame) -> DataFrame:
    """Each message cut at its mentions: K, event_time, part, id and text.

    Part 0 is the author. The text before the first mention is part 1, and every
    further part is a mention with the text after it.
    """
    text = F.coalesce(M.text_str(), F.lit(""))
    author = F.struct(M.user_str().alias("id"), F.when(M.user_str().isNull(), F.coalesce(
        F.when(M.username_str() != "", M.username_str()), M.bot_id_str())).alias("text"))
    ids = F.concat(F.array(F.lit(None).cast("string")), mention_ids(text))
    parts = F.zip_with(ids, F.split(text, MENTION_PATTERN), lambda i, t: F.struct(i.alias("id"), t.alias("text")))
    return messages.select(*M.K, M.event_time().alias("event_time"),
                           F.posexplode(F.concat(F.array(author), parts)).alias("part", "of")).select(
        *M.K, "event_time", "part", "of.id", "of.text")


def _slot() -> dict[str, Column]:
    """Consecutive stretches of a channel: an hour each, or a page for messages without a time."""
    hour = F.floor(F.unix_micros("event_time") / MICROS_PER_HOUR)
    return {"hour": F.coalesce(hour, F.lit(1 << 60)),
            "back": F.when(F.col("event_time").isNull(), -F.col("page_no")).otherwise(0)}


def channel_transcripts(messages: DataFrame, users: DataFrame) -> DataFrame:
    """One line per message, with the author's name and names in place of mentions.

    ``users`` are the current users of the directory. A name is looked up once for every
    mention and put between the pieces of text, so that inserted names are never
    searched again. Lines are numbered within stretches of an hour, after the
    number of lines before them, so that a channel of any size is shared by many tasks.
    """
    spoken = messages.filter(M.is_message())
    named = _parts(spoken).join(display_names(users), ["workspace", "id"], "left")
    name, text = F.coalesce("shown", "id", F.lit("")), F.coalesce("text", F.lit(""))
    piece = F.when(F.col("part") > 1, F.concat(F.lit("@"), name, text)).otherwise(F.concat(name, text))
    lines = named.select(*M.K, "event_time", "part", piece.alias("piece")).groupBy(*M.K).agg(
        F.max("event_time").alias("event_time"), F.max(F.when(F.col("part") == 0, F.col("piece"))).alias("author"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("part") > 0, F.struct("part", "piece")))),
                                 lambda p: p["piece"]), "").alias("line"))

    slot = [*CHANNEL, "hour", "back"]
    sizes = (spoken.select(*CHANNEL, "page_no", M.event_time().alias("event_time")).withColumns(_slot())
             .groupBy(*slot).agg(F.count("*").alias("n")))
    earlier = Window.partitionBy(*CHANNEL).orderBy("hour", "back").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*slot, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*slot).orderBy(F.col("event_time"), F.col("page_no").desc(), F.col("pos").desc())
    return (lines.withColumns(_slot()).withColumn("place", F.row_number().over(within)).join(before, slot)
            .select(*M.K, (F.col("before") + F.col("place")).alias("line_no"), "event_time", "author", "line"))
