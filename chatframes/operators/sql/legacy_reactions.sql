SELECT workspace, channel_id, page_no, pos, reaction_pos, json_extract_string(x, '$.name') AS name,
  list_transform(json_extract(x, '$.users[*]'), lambda u: json_extract_string(u, '$')) AS users
FROM (
  SELECT workspace, channel_id, page_no, pos, unnest(items) AS x, generate_subscripts(items, 1) - 1 AS reaction_pos
  FROM (SELECT *, json_extract(r, '$.reactions[*]') AS items FROM ({{legacy_records}})
        WHERE valid AND json_type(r, '$.reactions') = 'ARRAY')
)
