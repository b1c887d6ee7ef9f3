SELECT workspace, channel_id, page_no, pos,
       coalesce(type_s, 'empty-message-type') AS type,
       coalesce(subtype_s, 'empty-message-subtype') AS subtype,
       coalesce(text_s, 'empty-text') AS text,
       coalesce(ts_s, 'empty-timestamp') AS ts,
       user_s AS "user", username_s AS username, bot_id_s AS bot_id, event_time
FROM ({{history_message_facts}})
