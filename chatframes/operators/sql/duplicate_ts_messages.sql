SELECT workspace, channel_id, ts_s AS ts, count(*) AS messages, count(DISTINCT msg::VARCHAR) AS distinct_docs,
       list_sort(list_distinct(list(coalesce(subtype_s, 'empty-message-subtype')))) AS subtypes
FROM ({{history_message_facts}}) WHERE ts_s IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
