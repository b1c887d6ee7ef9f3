SELECT workspace, channel_id, page_no, pos,
       is_message,
       subtype_s IS NOT NULL AS has_subtype,
       coalesce(json_type(msg, '$.file') = 'OBJECT', false) AS has_file,
       coalesce(json_type(msg, '$.replies') = 'ARRAY', false) AS has_replies,
       coalesce(json_type(msg, '$.reactions') = 'ARRAY', false) AS has_reactions,
       coalesce(json_type(msg, '$.attachments') = 'ARRAY', false) AS has_attachments,
       coalesce(username_s <> '', false) AS has_username,
       bot_id_s IS NOT NULL AS has_bot_id,
       coalesce(json_type(msg, '$.file.initial_comment') = 'OBJECT', false) AS has_initial_comment,
       coalesce(json_type(msg, '$.comment.reactions') = 'ARRAY', false) AS has_comment_reactions
FROM ({{history_message_facts}})
