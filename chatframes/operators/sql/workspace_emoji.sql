SELECT workspace, k AS name, json_extract_string(j, '$.emoji."' || k || '"') AS image FROM (
  SELECT workspace, j, unnest(json_keys(j, '$.emoji')) AS k
  FROM ({{accepted_page_rows}})
  WHERE source = 'emoji_pages' AND parsed AND json_type(j, '$.emoji') = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(json_keys(j, '$.emoji')) AS kk)
                    WHERE json_type(j, '$.emoji."' || kk || '"') <> 'VARCHAR')
)
