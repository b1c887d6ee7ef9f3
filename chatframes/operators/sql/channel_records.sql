-- Channel objects of parsed channel pages, with validity of all required fields.
SELECT workspace, page_no, pos, page_id, fetched_at,
  json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.name') AS name,
  json_extract_string(r, '$.name_normalized') AS name_normalized, json_extract_string(r, '$.creator') AS creator,
  CASE WHEN json_type(r, '$.created') IN ('BIGINT', 'UBIGINT') THEN json_extract(r, '$.created')::BIGINT END AS created,
  CASE WHEN json_type(r, '$.num_members') IN ('BIGINT', 'UBIGINT') THEN json_extract(r, '$.num_members')::BIGINT END AS num_members,
  CASE WHEN json_type(r, '$.is_archived') = 'BOOLEAN' THEN json_extract(r, '$.is_archived')::BOOLEAN END AS is_archived,
  CASE WHEN json_type(r, '$.is_private') = 'BOOLEAN' THEN json_extract(r, '$.is_private')::BOOLEAN END AS is_private,
  CASE WHEN json_type(r, '$.is_general') = 'BOOLEAN' THEN json_extract(r, '$.is_general')::BOOLEAN END AS is_general,
  json_extract_string(r, '$.topic.value') AS topic, json_extract_string(r, '$.purpose.value') AS purpose,
  list_transform(json_extract(r, '$.members[*]'), lambda x: json_extract_string(x, '$')) AS members,
  list_transform(json_extract(r, '$.previous_names[*]'), lambda x: json_extract_string(x, '$')) AS previous_names,
  json_type(r, '$.id') = 'VARCHAR' AND json_type(r, '$.name') = 'VARCHAR'
  AND json_type(r, '$.name_normalized') = 'VARCHAR' AND json_type(r, '$.creator') = 'VARCHAR'
  AND json_type(r, '$.created') IN ('BIGINT', 'UBIGINT') AND json_type(r, '$.num_members') IN ('BIGINT', 'UBIGINT')
  AND json_type(r, '$.is_channel') = 'BOOLEAN' AND json_type(r, '$.is_archived') = 'BOOLEAN'
  AND json_type(r, '$.is_general') = 'BOOLEAN' AND json_type(r, '$.is_shared') = 'BOOLEAN'
  AND json_type(r, '$.is_org_shared') = 'BOOLEAN' AND json_type(r, '$.is_member') = 'BOOLEAN'
  AND json_type(r, '$.is_private') = 'BOOLEAN' AND json_type(r, '$.is_mpim') = 'BOOLEAN'
  AND json_type(r, '$.members') = 'ARRAY'
  AND coalesce(list_bool_and(list_transform(json_extract(r, '$.members[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
  AND json_type(r, '$.previous_names') = 'ARRAY'
  AND coalesce(list_bool_and(list_transform(json_extract(r, '$.previous_names[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
  AND json_type(r, '$.topic') = 'OBJECT' AND json_type(r, '$.topic.value') = 'VARCHAR'
  AND json_type(r, '$.topic.creator') = 'VARCHAR' AND json_type(r, '$.topic.last_set') IN ('BIGINT', 'UBIGINT')
  AND json_type(r, '$.purpose') = 'OBJECT' AND json_type(r, '$.purpose.value') = 'VARCHAR'
  AND json_type(r, '$.purpose.creator') = 'VARCHAR' AND json_type(r, '$.purpose.last_set') IN ('BIGINT', 'UBIGINT') AS valid
FROM (
  SELECT workspace, page_no, page_id, fetched_at, unnest(items) AS r, generate_subscripts(items, 1) - 1 AS pos
  FROM (SELECT *, json_extract(j, '$.channels[*]') AS items FROM ({{accepted_page_rows}})
        WHERE source = 'channel_pages' AND parsed AND json_type(j, '$.channels') = 'ARRAY')
) WHERE json_type(r) = 'OBJECT'
