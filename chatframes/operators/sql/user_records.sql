-- Member objects of usable user pages, with the first failing field (null when valid).
SELECT workspace, page_no, pos, page_id, fetched_at,
  CASE WHEN json_type(r, '$.id') = 'VARCHAR' THEN json_extract_string(r, '$.id') END AS id,
  CASE WHEN json_type(r, '$.team_id') = 'VARCHAR' THEN json_extract_string(r, '$.team_id') END AS team_id,
  CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN json_extract_string(r, '$.name') END AS name,
  CASE WHEN json_type(r, '$.deleted') = 'BOOLEAN' THEN json_extract(r, '$.deleted')::BOOLEAN END AS deleted,
  CASE WHEN json_type(r, '$.is_bot') = 'BOOLEAN' THEN json_extract(r, '$.is_bot')::BOOLEAN END AS is_bot,
  coalesce(CASE WHEN json_type(r, '$.is_admin') = 'BOOLEAN' THEN json_extract(r, '$.is_admin')::BOOLEAN END, false) AS is_admin,
  coalesce(CASE WHEN json_type(r, '$.is_owner') = 'BOOLEAN' THEN json_extract(r, '$.is_owner')::BOOLEAN END, false) AS is_owner,
  coalesce(CASE WHEN json_type(r, '$.is_primary_owner') = 'BOOLEAN' THEN json_extract(r, '$.is_primary_owner')::BOOLEAN END, false) AS is_primary_owner,
  coalesce(CASE WHEN json_type(r, '$.bot_id') = 'VARCHAR' THEN json_extract_string(r, '$.bot_id') END, '') AS bot_id,
  coalesce(CASE WHEN json_type(r, '$.user') = 'VARCHAR' THEN json_extract_string(r, '$.user') END, '') AS "user",
  coalesce(CASE WHEN json_type(r, '$.profile.first_name') = 'VARCHAR' THEN json_extract_string(r, '$.profile.first_name') END, '') AS first_name,
  coalesce(CASE WHEN json_type(r, '$.profile.real_name') = 'VARCHAR' THEN json_extract_string(r, '$.profile.real_name') END, '') AS real_name,
  coalesce(CASE WHEN json_type(r, '$.profile.last_name') = 'VARCHAR' THEN json_extract_string(r, '$.profile.last_name') END, '') AS last_name,
  coalesce(CASE WHEN json_type(r, '$.profile.display_name') = 'VARCHAR' THEN json_extract_string(r, '$.profile.display_name') END, '') AS display_name,
  coalesce(CASE WHEN json_type(r, '$.profile.email') = 'VARCHAR' THEN json_extract_string(r, '$.profile.email') END, '') AS email,
  coalesce(CASE WHEN json_type(r, '$.profile.status_text') = 'VARCHAR' THEN json_extract_string(r, '$.profile.status_text') END, '') AS status_text,
  coalesce(CASE WHEN json_type(r, '$.profile.status_emoji') = 'VARCHAR' THEN json_extract_string(r, '$.profile.status_emoji') END, '') AS status_emoji,
  coalesce(CASE WHEN json_type(r, '$.profile.title') = 'VARCHAR' THEN json_extract_string(r, '$.profile.title') END, '') AS title,
  coalesce(CASE WHEN json_type(r, '$.profile.skype') = 'VARCHAR' THEN json_extract_string(r, '$.profile.skype') END, '') AS skype,
  coalesce(CASE WHEN json_type(r, '$.profile.phone') = 'VARCHAR' THEN json_extract_string(r, '$.profile.phone') END, '') AS phone,
  coalesce(CASE WHEN json_type(r, '$.profile.image_72') = 'VARCHAR' THEN json_extract_string(r, '$.profile.image_72') END, '') AS image_72,
  json_type(r, '$.id') = 'VARCHAR' AND json_type(r, '$.team_id') = 'VARCHAR' AND json_type(r, '$.name') = 'VARCHAR'
  AND json_type(r, '$.deleted') = 'BOOLEAN' AND json_type(r, '$.is_bot') = 'BOOLEAN'
  AND coalesce(json_type(r, '$.is_admin'), 'NULL') IN ('NULL', 'BOOLEAN')
  AND coalesce(json_type(r, '$.is_owner'), 'NULL') IN ('NULL', 'BOOLEAN')
  AND coalesce(json_type(r, '$.is_primary_owner'), 'NULL') IN ('NULL', 'BOOLEAN')
  AND coalesce(json_type(r, '$.bot_id'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.user'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(r, '$.profile.first_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.real_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.last_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.display_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.email'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.status_text'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.status_emoji'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.title'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.skype'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.phone'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(r, '$.profile.image_72'), 'NULL') IN ('NULL', 'VARCHAR') AS valid
FROM (
  SELECT workspace, page_no, page_id, fetched_at, unnest(items) AS r, generate_subscripts(items, 1) - 1 AS pos
  FROM (SELECT *, json_extract(j, '$.members[*]') AS items FROM ({{accepted_page_rows}})
        WHERE source = 'user_pages' AND parsed AND json_type(j, '$.ok') = 'BOOLEAN'
          AND json_type(j, '$.members') = 'ARRAY' AND json_type(j, '$.cache_ts') IN ('BIGINT', 'UBIGINT'))
) WHERE json_type(r) = 'OBJECT'
