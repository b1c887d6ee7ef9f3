SELECT workspace, author, mentioned, count(*) AS mentions, count(DISTINCT channel_id) AS channels
FROM (SELECT workspace, channel_id, user_s AS author, unnest(all_mentions) AS mentioned
      FROM ({{history_message_facts}}) WHERE is_message AND user_s IS NOT NULL)
GROUP BY ALL
