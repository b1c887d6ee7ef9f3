SELECT workspace, channel_id, page_no, pos,
       coalesce(CASE WHEN json_type(msg, '$.file.initial_comment.id') = 'VARCHAR' THEN json_extract_string(msg, '$.file.initial_comment.id') END, '') AS comment_id,
       coalesce(CASE WHEN json_type(msg, '$.file.initial_comment.timestamp') IN ('BIGINT', 'UBIGINT') THEN json_extract(msg, '$.file.initial_comment.timestamp')::BIGINT END, 0) AS timestamp,
       coalesce(CASE WHEN json_type(msg, '$.file.initial_comment.user') = 'VARCHAR' THEN json_extract_string(msg, '$.file.initial_comment.user') END, '') AS "user",
       ic_s AS comment
FROM ({{history_message_facts}})
WHERE json_type(msg, '$.file.initial_comment') = 'OBJECT'
  AND coalesce(json_type(msg, '$.file.initial_comment.id'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(msg, '$.file.initial_comment.user'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(msg, '$.file.initial_comment.timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
