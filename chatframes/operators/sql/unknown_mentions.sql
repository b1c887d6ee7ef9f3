SELECT workspace, mentioned, count(*) AS mentions, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT workspace, event_time, unnest(all_mentions) AS mentioned FROM ({{history_message_facts}}) WHERE is_message) m
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT workspace, json_extract_string(r, '$.id') AS id FROM (
      SELECT workspace, unnest(json_extract(j, '$.members[*]')) AS r FROM ({{accepted_page_rows}})
      WHERE source = 'user_pages' AND parsed AND json_type(j, '$.members') = 'ARRAY')
    WHERE json_type(r) = 'OBJECT' AND json_type(r, '$.id') = 'VARCHAR') k
  WHERE k.workspace = m.workspace AND k.id = m.mentioned)
GROUP BY ALL
