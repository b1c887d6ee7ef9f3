SELECT workspace, channel_id, page_no, pos, mention_pos, mentioned FROM (
  SELECT workspace, channel_id, page_no, pos,
         unnest(m) AS mentioned, generate_subscripts(m, 1) - 1 AS mention_pos
  FROM (SELECT *, regexp_extract_all(text_s, '<@([A-Za-z0-9_]+)(?:\|[A-Za-z0-9_]+)*>', 1) AS m
        FROM ({{history_message_facts}}) WHERE text_s IS NOT NULL)
)
