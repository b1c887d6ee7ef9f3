SELECT * FROM (
  SELECT workspace, channel_id, mentioned, mentions,
         (rank() OVER (PARTITION BY workspace, channel_id ORDER BY mentions DESC))::INTEGER AS rank
  FROM (SELECT workspace, channel_id, mentioned, count(*) AS mentions
        FROM (SELECT workspace, channel_id, unnest(all_mentions) AS mentioned
              FROM ({{history_message_facts}}) WHERE is_message)
        GROUP BY ALL)
) WHERE rank <= 3
