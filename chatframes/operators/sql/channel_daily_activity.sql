SELECT workspace, channel_id, CAST(event_time AS DATE) AS day, count(*) AS messages,
       count(DISTINCT user_s) AS authors, sum(len(all_mentions)) AS mentions
FROM ({{history_message_facts}}) WHERE is_message AND event_time IS NOT NULL
GROUP BY ALL
