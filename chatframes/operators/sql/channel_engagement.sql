SELECT c.workspace, c.id AS channel_id, coalesce(h.messages, 0) AS messages, coalesce(h.authors, 0) AS authors,
       c.num_members, len(c.members)::INTEGER AS member_count,
       (SELECT count(DISTINCT f.user_s) FROM ({{history_message_facts}}) f
        WHERE f.is_message AND f.workspace = c.workspace AND f.channel_id = c.id AND f.user_s IS NOT NULL
          AND NOT list_contains(c.members, f.user_s)) AS outside_authors,
       c.is_archived
FROM ({{current_channels}}) c
LEFT JOIN (SELECT workspace, channel_id, count(*) AS messages, count(DISTINCT user_s) AS authors
           FROM ({{history_message_facts}}) WHERE is_message GROUP BY ALL) h
  ON c.workspace = h.workspace AND c.id = h.channel_id
