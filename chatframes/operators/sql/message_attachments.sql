SELECT workspace, channel_id, page_no, pos, att_pos, attachment FROM (
  SELECT workspace, channel_id, page_no, pos, unnest(items) AS attachment, generate_subscripts(items, 1) - 1 AS att_pos
  FROM (SELECT *, json_extract(msg, '$.attachments[*]') AS items FROM ({{history_message_facts}})
        WHERE json_type(msg, '$.attachments') = 'ARRAY')
)
