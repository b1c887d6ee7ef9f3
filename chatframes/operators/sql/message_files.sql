SELECT workspace, channel_id, page_no, pos,
  CASE WHEN json_type(msg, '$.file.id') = 'VARCHAR' THEN json_extract_string(msg, '$.file.id') ELSE 'empty-file-id' END AS file_id,
  CASE WHEN json_type(msg, '$.file.name') = 'VARCHAR' THEN json_extract_string(msg, '$.file.name') ELSE 'empty-file-name' END AS name,
  CASE WHEN json_type(msg, '$.file.title') = 'VARCHAR' THEN json_extract_string(msg, '$.file.title') ELSE 'empty-file-title' END AS title,
  CASE WHEN json_type(msg, '$.file.filetype') = 'VARCHAR' THEN json_extract_string(msg, '$.file.filetype') ELSE 'empty-file-type' END AS filetype,
  CASE WHEN json_type(msg, '$.file.url_private') = 'VARCHAR' THEN json_extract_string(msg, '$.file.url_private') ELSE 'empty-file-url_private' END AS url_private,
  CASE WHEN json_type(msg, '$.file.mimetype') = 'VARCHAR' THEN json_extract_string(msg, '$.file.mimetype') ELSE 'empty-file-mimetype' END AS mimetype,
  CASE WHEN json_type(msg, '$.file.pretty_type') = 'VARCHAR' THEN json_extract_string(msg, '$.file.pretty_type') ELSE 'empty-file-pretty_type' END AS pretty_type,
  CASE WHEN json_type(msg, '$.file.mode') = 'VARCHAR' THEN json_extract_string(msg, '$.file.mode') ELSE 'empty-file-mode' END AS mode,
  CASE WHEN json_type(msg, '$.file.external_type') = 'VARCHAR' THEN json_extract_string(msg, '$.file.external_type') ELSE 'empty-external_type' END AS external_type,
  CASE WHEN json_type(msg, '$.file.permalink') = 'VARCHAR' THEN json_extract_string(msg, '$.file.permalink') ELSE 'empty-permalink' END AS permalink,
  CASE WHEN json_type(msg, '$.file.thumb_1024') = 'VARCHAR' THEN json_extract_string(msg, '$.file.thumb_1024') ELSE 'empty-thumb_1024' END AS thumb_1024,
  CASE WHEN json_type(msg, '$.file.thumb_360') = 'VARCHAR' THEN json_extract_string(msg, '$.file.thumb_360') END AS thumb_360,
  CASE WHEN json_type(msg, '$.file.thumb_pdf') = 'VARCHAR' THEN json_extract_string(msg, '$.file.thumb_pdf') END AS thumb_pdf,
  CASE WHEN json_type(msg, '$.file.thumb_video') = 'VARCHAR' THEN json_extract_string(msg, '$.file.thumb_video') END AS thumb_video,
  coalesce(CASE WHEN json_type(msg, '$.file.timestamp') IN ('BIGINT', 'UBIGINT') THEN json_extract(msg, '$.file.timestamp')::BIGINT END, 0) AS timestamp,
  coalesce(CASE WHEN json_type(msg, '$.file.created') IN ('BIGINT', 'UBIGINT') THEN json_extract(msg, '$.file.created')::BIGINT END, 0) AS created,
  coalesce(CASE WHEN json_type(msg, '$.file.is_external') = 'BOOLEAN' THEN json_extract(msg, '$.file.is_external')::BOOLEAN END, false) AS is_external
FROM ({{history_message_facts}})
WHERE json_type(msg, '$.file') = 'OBJECT'
