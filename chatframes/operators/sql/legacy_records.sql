-- Message objects of accepted parsed legacy pages, with strict validity.
SELECT workspace, channel_id, page_no, pos, page_id, r,
  json_extract_string(r, '$.type') AS type, json_extract_string(r, '$.subtype') AS subtype,
  json_extract_string(r, '$.ts') AS ts, json_extract_string(r, '$.text') AS text, json_extract_string(r, '$.bot_id') AS bot_id,
  coalesce(CASE WHEN json_type(r, '$.attachments') = 'ARRAY' THEN json_array_length(r, '$.attachments') END, 0)::INTEGER AS attachment_count,
  coalesce(CASE WHEN json_type(r, '$.reactions') = 'ARRAY' THEN json_array_length(r, '$.reactions') END, 0)::INTEGER AS reaction_count,
  coalesce(json_type(r, '$.type') = 'VARCHAR' AND json_type(r, '$.subtype') = 'VARCHAR' AND json_type(r, '$.ts') = 'VARCHAR'
    AND json_type(r, '$.text') = 'VARCHAR' AND json_type(r, '$.bot_id') = 'VARCHAR'
    AND (coalesce(json_type(r, '$.attachments'), 'NULL') = 'NULL'
         OR (json_type(r, '$.attachments') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(r, '$.attachments[*]'),
             lambda a: coalesce(json_type(a) = 'OBJECT' AND json_type(a, '$.fallback') = 'VARCHAR' AND json_type(a, '$.text') = 'VARCHAR'
               AND json_type(a, '$.pretext') = 'VARCHAR' AND json_type(a, '$.color') = 'VARCHAR'
               AND json_type(a, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(a, '$.mrkdwn_in') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(a, '$.mrkdwn_in[*]'), lambda m: json_type(m) = 'VARCHAR')), true), false))), true)))
    AND (coalesce(json_type(r, '$.reactions'), 'NULL') = 'NULL'
         OR (json_type(r, '$.reactions') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(r, '$.reactions[*]'),
             lambda x: coalesce(json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR' AND json_type(x, '$.users') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(x, '$.users[*]'), lambda u: json_type(u) = 'VARCHAR')), true), false))), true))),
    false) AS valid
FROM (
  SELECT workspace, channel_id, page_no, page_id, unnest(items) AS r, generate_subscripts(items, 1) - 1 AS pos
  FROM (SELECT *, json_extract(j, '$.messages[*]') AS items FROM ({{accepted_page_rows}})
        WHERE source = 'legacy_pages' AND parsed AND json_type(j, '$.messages') = 'ARRAY')
) WHERE json_type(r) = 'OBJECT'
