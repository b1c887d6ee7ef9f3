SELECT a.*, u.id IS NOT NULL AS known, u.deleted, u.is_bot FROM (
  SELECT workspace, user_s AS "user", count(*) AS messages, count(DISTINCT channel_id) AS channels,
         sum(len(all_mentions)) AS mentions_made, min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM ({{history_message_facts}}) WHERE is_message AND user_s IS NOT NULL GROUP BY ALL
) a LEFT JOIN ({{user_directory_upsert}}) u ON a.workspace = u.workspace AND a."user" = u.id
