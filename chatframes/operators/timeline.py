"""What followed what in a channel: answers to mentions, and who was a member when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.operators import messages as M
from chatframes.operators.mentions import all_mentions_col, eligible
from chatframes.operators.messages import K
from chatframes.operators.threads import thread_replies
from chatframes.session import checkpoint_root

JOINS = ["channel_join", "group_join"]
LEAVES = ["channel_leave", "group_leave"]


def _authored(messages: DataFrame) -> DataFrame:
    """Messages with a known author and time."""
    return messages.filter(M.is_message() & M.user_str().isNotNull()).withColumn(
        "event_time", M.event_time()).filter("event_time is not null")


def mention_answers(messages: DataFrame, reply_pages: DataFrame, blocked: list[str]) -> DataFrame:
    """One row per message and person it mentions, with the time at which that person next wrote.

    Messages of the same channel and replies in its threads count, but not system
    messages such as leaving. ``answer_time`` is null if the person never wrote again.

    A person's messages in a channel are searched day by day, and what a day lacks comes
    from a summary with one row per day, so that busy people are spread over tasks.
    """
    place = ["workspace", "channel_id", "person", "day"]
    author = M.user_str()

    def entry(person: Column, asked: bool) -> Column:
        return F.struct(person.alias("person"), F.lit(asked).alias("asked"))

    def entries(rows: DataFrame, asked: Column) -> DataFrame:
        wrote = F.filter(F.array(entry(author, False)), lambda _: eligible(blocked))
        return rows.select(*K, author.alias("author"), "event_time", F.explode(F.concat(asked, wrote)).alias("e"))

    others = F.transform(F.array_except(all_mentions_col(blocked), F.array(author)), lambda p: entry(p, True))
    nobody = F.filter(F.array(entry(author, True)), lambda _: F.lit(False))
    checkpoint_root(messages.sparkSession)
    # These narrow rows are used twice below, so they are stored rather than parsed again.
    rows = (entries(_authored(messages), others).unionByName(entries(_authored(thread_replies(reply_pages)), nobody))
            .select(*K, "author", "event_time", "e.*").withColumns({
                "at": F.unix_micros("event_time"), "wrote_at": F.when(~F.col("asked"), F.col("event_time"))})
            .withColumn("day", F.floor(F.col("at") / 86_400_000_000)).checkpoint())

    later = Window.partitionBy(*place).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*place[:3]).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*place).agg(F.min("wrote_at").alias("first")).select(
        *place, F.last("first", ignorenulls=True).over(later_days).alias("next_day"))
    return (rows.withColumn("same_day", F.min("wrote_at").over(later)).filter("asked")
            .join(days.filter("next_day is not null"), place, "left")
            .select(*K, F.col("person").alias("mentioned"), "author", "event_time",
                    F.coalesce("same_day", "next_day").alias("answer_time")))


def channel_membership_periods(messages: DataFrame) -> DataFrame:
    """Who was in which channel from when to when, from join and leave messages.

    ``joined_at`` is null for people who joined before the history begins, and ``left_at``
    for those who never left. Repeated joins or leaves change nothing.
    """
    person = ["workspace", "channel_id", "user"]
    joins = M.subtype_str().isin(JOINS)
    events = _authored(messages).filter(M.subtype_str().isin(JOINS + LEAVES)).select(
        "workspace", "channel_id", M.user_str().alias("user"), "event_time", "page_no", "pos", joins.alias("joins"))
    # Pages run from new to old, so of two events at the same time the one further down came first.
    order = Window.partitionBy(*person).orderBy("event_time", F.desc("page_no"), F.desc("pos"))
    changes = events.withColumn("before", F.lag("joins").over(order)).filter(~F.col("joins").eqNullSafe(F.col("before")))
    periods = changes.withColumn("next_time", F.lead("event_time").over(order)).filter("joins or before is null")
    return periods.select(
        *person, F.row_number().over(order).cast("long").alias("period"),
        F.when(F.col("joins"), F.col("event_time")).alias("joined_at"),
        F.when(F.col("joins"), F.col("next_time")).otherwise(F.col("event_time")).alias("left_at"))
