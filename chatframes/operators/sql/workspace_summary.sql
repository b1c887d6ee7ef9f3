SELECT w.workspace, t.name AS team_name, t.error AS team_error,
  coalesce(u.people, 0) AS people, coalesce(u.bots, 0) AS bots, coalesce(u.deleted, 0) AS deleted,
  coalesce(c.channels, 0) AS channels, coalesce(c.archived, 0) AS archived,
  coalesce(h.history_channels, 0) AS history_channels, coalesce(h.messages, 0) AS messages,
  coalesce(h.mentions, 0) AS mentions, coalesce(e.emoji, 0) AS emoji
FROM (SELECT DISTINCT workspace FROM ({{landed_pages}})) w
LEFT JOIN ({{team_details_load}}) t ON t.workspace = w.workspace
LEFT JOIN (SELECT workspace, sum(CASE WHEN NOT is_bot AND NOT deleted THEN 1 ELSE 0 END) AS people,
                  sum(CASE WHEN is_bot THEN 1 ELSE 0 END) AS bots, sum(CASE WHEN deleted THEN 1 ELSE 0 END) AS deleted
           FROM ({{user_directory_upsert}}) GROUP BY ALL) u ON u.workspace = w.workspace
LEFT JOIN (SELECT workspace, count(*) AS channels, sum(CASE WHEN is_archived THEN 1 ELSE 0 END) AS archived
           FROM ({{channel_directory_upsert}}) GROUP BY ALL) c ON c.workspace = w.workspace
LEFT JOIN (SELECT workspace, count(DISTINCT channel_id) AS history_channels,
                  sum(CASE WHEN is_message THEN 1 ELSE 0 END) AS messages,
                  sum(CASE WHEN is_message THEN len(all_mentions) ELSE 0 END) AS mentions
           FROM ({{history_message_facts}}) GROUP BY ALL) h ON h.workspace = w.workspace
LEFT JOIN (SELECT workspace, count(*) AS emoji FROM ({{workspace_emoji}}) GROUP BY ALL) e ON e.workspace = w.workspace
