SELECT workspace, channel_id, page_no, pos, coalesce(ts_s, 'empty-timestamp') AS ts,
       coalesce(text_s, 'empty-text') AS text, username_s AS username, bot_id_s AS bot_id,
       CASE WHEN json_type(msg, '$.attachments') = 'ARRAY' THEN json_array_length(msg, '$.attachments') END::INTEGER AS attachment_count,
       coalesce(CASE WHEN json_type(msg, '$.reactions') = 'ARRAY' THEN json_array_length(msg, '$.reactions') END, 0)::INTEGER AS reaction_count,
       coalesce(CASE WHEN json_type(msg, '$.replies') = 'ARRAY' THEN json_array_length(msg, '$.replies') END, 0)::INTEGER AS reply_count,
       all_mentions AS mentions
FROM ({{history_message_facts}}) WHERE is_message AND subtype_s = 'bot_message'
