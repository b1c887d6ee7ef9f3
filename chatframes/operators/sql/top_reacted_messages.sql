SELECT * FROM (
  SELECT workspace, channel_id, page_no, pos, ts, reacting_users,
         (rank() OVER (PARTITION BY workspace, channel_id ORDER BY reacting_users DESC))::INTEGER AS rank
  FROM (
    SELECT f.workspace, f.channel_id, f.page_no, f.pos, coalesce(f.ts_s, 'empty-timestamp') AS ts,
           sum(len(r.users)) AS reacting_users
    FROM ({{history_message_facts}}) f
    JOIN ({{message_reactions}}) r
      ON r.workspace = f.workspace AND r.channel_id = f.channel_id AND r.page_no = f.page_no AND r.pos = f.pos
    WHERE f.is_message GROUP BY ALL
  ) WHERE reacting_users > 0
) WHERE rank <= 5
