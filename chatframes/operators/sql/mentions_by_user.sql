SELECT a.*, u.id IS NOT NULL AS known, u.real_name, u.deleted, u.is_bot FROM (
  SELECT workspace, mentioned, count(*) AS mentions, count(DISTINCT channel_id) AS channels,
         count(DISTINCT user_s) AS authors
  FROM (SELECT workspace, channel_id, user_s, unnest(all_mentions) AS mentioned
        FROM ({{history_message_facts}}) WHERE is_message)
  GROUP BY ALL
) a LEFT JOIN ({{user_directory_upsert}}) u ON a.workspace = u.workspace AND a.mentioned = u.id
