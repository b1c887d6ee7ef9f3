SELECT workspace, json_extract_string(msg, '$.file.id') AS file_id,
       sum(CASE WHEN subtype_s = 'file_share' THEN 1 ELSE 0 END) AS shares,
       sum(CASE WHEN subtype_s = 'file_comment' THEN 1 ELSE 0 END) AS comments,
       count(DISTINCT channel_id) AS channels, min(event_time) AS first_event, max(event_time) AS last_event,
       sum(CASE WHEN subtype_s = 'file_share' THEN 1 ELSE 0 END) = 0 AS orphan
FROM ({{history_message_facts}})
WHERE is_message AND subtype_s IN ('file_share', 'file_comment') AND json_type(msg, '$.file.id') = 'VARCHAR'
GROUP BY ALL
