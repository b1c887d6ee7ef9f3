SELECT workspace, id AS channel_id, name, is_archived, created FROM ({{current_channels}}) c
WHERE NOT EXISTS (SELECT 1 FROM history_pages h WHERE h.workspace = c.workspace AND h.channel_id = c.id)
