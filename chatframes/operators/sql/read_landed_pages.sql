SELECT page_id, workspace, channel_id, page_no, cursor, status, fetched_at, body,
       CASE WHEN json_valid(body) THEN CASE json_type(body::JSON) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS doc_kind,
       CASE WHEN json_valid(body) AND json_type(body::JSON, '$.messages') = 'ARRAY'
            THEN json_array_length(body::JSON, '$.messages') END::INTEGER AS payload_size
FROM history_pages
