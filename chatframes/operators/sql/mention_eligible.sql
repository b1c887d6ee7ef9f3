SELECT workspace, channel_id, page_no, pos, coalesce(subtype_s, 'empty-message-subtype') AS subtype, eligible
FROM ({{history_message_facts}})
