SELECT workspace, "user", min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS messages, count(DISTINCT channel_id) AS channels
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY workspace, "user" ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT workspace, channel_id, user_s AS "user", event_time,
               lag(event_time) OVER (PARTITION BY workspace, user_s ORDER BY event_time) AS prev
        FROM ({{history_message_facts}}) WHERE is_message AND user_s IS NOT NULL AND event_time IS NOT NULL)
)
GROUP BY workspace, "user", session_no
