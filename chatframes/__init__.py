"""chatframes: Spark jobs over landed team-chat Web API responses.

Landed responses (one row per HTTP response, raw JSON body) are turned into
typed tables of users, channels, teams, emoji and messages; messages are
classified into buckets, user mentions are mined, child arrays are unnested
and shared files are joined to their comments.  Every job is a
``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
