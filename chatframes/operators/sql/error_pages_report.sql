SELECT workspace, source, kind, count(DISTINCT page_id) AS pages FROM (
  SELECT workspace, source, page_id,
    CASE WHEN status <> 200 THEN 'http_' || status::VARCHAR
         WHEN NOT parsed THEN 'unparsable'
         WHEN NOT coalesce(json_type(j, '$.ok') = 'BOOLEAN' AND json_extract(j, '$.ok')::BOOLEAN, false)
           THEN 'api_error:' || coalesce(CASE WHEN json_type(j, '$.error') = 'VARCHAR'
                                              THEN json_extract_string(j, '$.error') END, '')
    END AS kind
  FROM ({{landed_pages}})
) WHERE kind IS NOT NULL
GROUP BY workspace, source, kind
