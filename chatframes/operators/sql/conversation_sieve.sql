SELECT workspace, channel_id, page_no, pos, 'bot' AS bucket, ts, NULL::VARCHAR AS "user", len(mentions)::INTEGER AS mention_count FROM ({{bot_messages}})
UNION ALL SELECT workspace, channel_id, page_no, pos, 'user_attachment', ts, "user", len(mentions)::INTEGER FROM ({{user_attachment_messages}})
UNION ALL SELECT workspace, channel_id, page_no, pos, 'file_share', ts, "user", len(mentions)::INTEGER FROM ({{file_share_messages}})
UNION ALL SELECT workspace, channel_id, page_no, pos, 'file_comment', ts, "user", len(mentions)::INTEGER FROM ({{file_comment_messages}})
UNION ALL SELECT workspace, channel_id, page_no, pos, 'other', coalesce(ts_s, 'empty-timestamp'), user_s, len(all_mentions)::INTEGER
  FROM ({{history_message_facts}}) WHERE is_message AND NOT coalesce(subtype_s IN ('file_share', 'file_comment', 'bot_message'), false)
