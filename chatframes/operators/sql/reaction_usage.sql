SELECT r.workspace, r.name, count(*) AS uses, sum(len(r.users)) AS reacting_users,
       count(DISTINCT (r.channel_id, r.page_no, r.pos)) AS messages,
       bool_or(e.name IS NOT NULL) AS custom
FROM (SELECT * FROM ({{message_reactions}}) UNION ALL SELECT * FROM ({{comment_reactions}})) r
LEFT JOIN (SELECT DISTINCT workspace, name FROM ({{workspace_emoji}})) e ON e.workspace = r.workspace AND e.name = r.name
WHERE r.name <> ''
GROUP BY r.workspace, r.name
