SELECT source, page_id, workspace, channel_id, page_no, status, parsed, ok, error, next_cursor, cache_ts,
       status <> 200 OR NOT parsed OR NOT coalesce(ok, false) OR coalesce(next_cursor = '', true) AS is_terminal
FROM (
  SELECT DISTINCT source, page_id, workspace, channel_id, page_no, status, parsed,
    CASE WHEN parsed AND json_type(j, '$.ok') = 'BOOLEAN' THEN json_extract(j, '$.ok')::BOOLEAN END AS ok,
    CASE WHEN parsed AND json_type(j, '$.error') = 'VARCHAR' THEN json_extract_string(j, '$.error') END AS error,
    CASE WHEN parsed AND json_type(j, '$.response_metadata.next_cursor') = 'VARCHAR'
         THEN json_extract_string(j, '$.response_metadata.next_cursor') END AS next_cursor,
    CASE WHEN parsed AND json_type(j, '$.cache_ts') IN ('BIGINT', 'UBIGINT')
         THEN json_extract(j, '$.cache_ts')::BIGINT END AS cache_ts
  FROM ({{landed_pages}})
)
