SELECT e.workspace, e.channel_id, e.user_id, u.id IS NOT NULL AS known, u.deleted, u.is_bot
FROM (SELECT DISTINCT workspace, id AS channel_id, unnest(members) AS user_id FROM ({{current_channels}})) e
LEFT JOIN ({{user_directory_upsert}}) u ON e.workspace = u.workspace AND e.user_id = u.id
