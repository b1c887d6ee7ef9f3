SELECT workspace, channel_id, page_no, pos, att_pos,
  json_extract_string(a, '$.fallback') AS fallback, json_extract_string(a, '$.text') AS text,
  json_extract_string(a, '$.pretext') AS pretext, json_extract_string(a, '$.color') AS color,
  json_extract(a, '$.id')::BIGINT AS id,
  list_transform(json_extract(a, '$.mrkdwn_in[*]'), lambda m: json_extract_string(m, '$')) AS mrkdwn_in
FROM (
  SELECT workspace, channel_id, page_no, pos, unnest(items) AS a, generate_subscripts(items, 1) - 1 AS att_pos
  FROM (SELECT *, json_extract(r, '$.attachments[*]') AS items FROM ({{legacy_records}})
        WHERE valid AND json_type(r, '$.attachments') = 'ARRAY')
)
