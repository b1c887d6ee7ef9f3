SELECT workspace, channel_id, page_no, pos, reaction_pos,
  CASE WHEN good THEN json_extract_string(e, '$.name') ELSE '' END AS name,
  CASE WHEN good THEN list_transform(json_extract(e, '$.users[*]'), lambda x: json_extract_string(x, '$'))
       ELSE []::VARCHAR[] END AS users
FROM (
  SELECT *, coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
                     AND json_type(e, '$.users') = 'ARRAY'
                     AND coalesce(list_bool_and(list_transform(json_extract(e, '$.users[*]'),
                                                               lambda x: json_type(x) = 'VARCHAR')), true), false) AS good
  FROM (
    SELECT workspace, channel_id, page_no, pos, unnest(items) AS e, generate_subscripts(items, 1) - 1 AS reaction_pos
    FROM (SELECT *, json_extract(msg, '$.comment.reactions[*]') AS items FROM ({{history_message_facts}})
          WHERE json_type(msg, '$.comment') = 'OBJECT' AND json_type(msg, '$.comment.reactions') = 'ARRAY')
  )
)
