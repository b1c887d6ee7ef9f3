"""The user-mention grammar.

A mention is ``<@`` then an id of one or more ASCII word characters, then
zero or more ``|label`` groups of ASCII word characters, then ``>``.  The id
is group 1.  ``\\w`` is spelled out as ``[A-Za-z0-9_]`` so that the JVM never
treats accented letters as word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MENTION_PATTERN = r"<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>"

def empty_strings() -> Column:
    """A typed empty list of strings."""
    return F.array().cast("array<string>")


def mention_ids(text: Column) -> Column:
    """Ids mentioned in ``text``, left to right, repeats kept; [] for null text."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1), empty_strings())


def has_mention(text: Column) -> Column:
    return F.coalesce(text.rlike(MENTION_PATTERN), F.lit(False))
