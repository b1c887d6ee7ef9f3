SELECT workspace, bot_id_s AS bot_id, count(*) AS messages,
       sum(CASE WHEN subtype_s = 'bot_message' THEN 1 ELSE 0 END) AS bot_subtype,
       sum(CASE WHEN json_type(msg, '$.attachments') = 'ARRAY' AND json_array_length(msg, '$.attachments') > 0
                THEN 1 ELSE 0 END) AS with_attachments,
       count(DISTINCT channel_id) AS channels, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({{history_message_facts}}) WHERE is_message AND bot_id_s <> ''
GROUP BY ALL
