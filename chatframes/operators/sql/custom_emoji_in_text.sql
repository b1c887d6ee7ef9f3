-- Custom emoji written as :name: in text, and used as reactions.
SELECT e.workspace, e.name, coalesce(t.text_uses, 0) AS text_uses, coalesce(t.messages, 0) AS messages,
       coalesce(r.reaction_uses, 0) AS reaction_uses
FROM (SELECT DISTINCT workspace, name FROM ({{workspace_emoji}})) e
LEFT JOIN (
  SELECT workspace, name, count(*) AS text_uses, count(DISTINCT (channel_id, page_no, pos)) AS messages
  FROM (SELECT workspace, channel_id, page_no, pos,
               unnest(regexp_extract_all(text_s, ':([A-Za-z0-9_+\-]+):', 1)) AS name
        FROM ({{history_message_facts}}) WHERE is_message AND text_s IS NOT NULL)
  GROUP BY ALL
) t ON t.workspace = e.workspace AND t.name = e.name
LEFT JOIN (
  SELECT workspace, name, count(*) AS reaction_uses
  FROM (SELECT * FROM ({{message_reactions}}) UNION ALL SELECT * FROM ({{comment_reactions}}))
  GROUP BY ALL
) r ON r.workspace = e.workspace AND r.name = e.name
