SELECT workspace, channel_id, page_no, pos, coalesce(subtype_s, 'empty-message-subtype') AS subtype, user_s AS "user",
       coalesce(ts_s, 'empty-timestamp') AS ts, len(all_mentions)::INTEGER AS mention_count,
       CASE WHEN len(all_mentions) > 0 THEN json_merge_patch(msg, json_object('mentions', all_mentions)) ELSE msg END AS msg
FROM ({{history_message_facts}}) WHERE is_message AND NOT coalesce(subtype_s IN ('file_share', 'file_comment', 'bot_message'), false)
