SELECT workspace, channel_id, page_no, pos, coalesce(ts_s, 'empty-timestamp') AS ts,
       coalesce(text_s, 'empty-text') AS text,
       CASE WHEN json_type(msg, '$.file.id') = 'VARCHAR' THEN json_extract_string(msg, '$.file.id') ELSE 'empty-file-id' END AS file_id,
       CASE WHEN json_type(msg, '$.comment.user') = 'VARCHAR' THEN json_extract_string(msg, '$.comment.user') ELSE 'empty-file_user_comment' END AS "user",
       reaction_count, comment_mentions AS mentions,
       CASE WHEN reaction_count > 0 OR len(comment_mentions) > 0 THEN cc_s END AS comment
FROM (SELECT *, coalesce(CASE WHEN json_type(msg, '$.comment.reactions') = 'ARRAY'
                              THEN json_array_length(msg, '$.comment.reactions') END, 0)::INTEGER AS reaction_count
      FROM ({{history_message_facts}}))
WHERE is_message AND subtype_s = 'file_comment'
