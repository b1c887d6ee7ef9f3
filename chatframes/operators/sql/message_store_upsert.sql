SELECT workspace, channel_id, ts_s AS ts, coalesce(user_s, bot_id_s, '') AS author,
       coalesce(subtype_s, 'empty-message-subtype') AS subtype, page_id, msg
FROM ({{history_message_facts}}) WHERE ts_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workspace, channel_id, ts_s, coalesce(user_s, bot_id_s, '')
                           ORDER BY fetched_at DESC, page_no DESC, pos DESC) = 1
