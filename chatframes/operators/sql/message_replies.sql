SELECT workspace, channel_id, page_no, pos, reply_pos,
  CASE WHEN good THEN json_extract_string(e, '$.ts') ELSE '' END AS ts,
  CASE WHEN good THEN json_extract_string(e, '$.user') ELSE '' END AS "user"
FROM (
  SELECT *, coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.ts') = 'VARCHAR'
                     AND json_type(e, '$.user') = 'VARCHAR', false) AS good
  FROM (
    SELECT workspace, channel_id, page_no, pos, unnest(items) AS e, generate_subscripts(items, 1) - 1 AS reply_pos
    FROM (SELECT *, json_extract(msg, '$.replies[*]') AS items FROM ({{history_message_facts}})
          WHERE json_type(msg, '$.replies') = 'ARRAY')
  )
)
