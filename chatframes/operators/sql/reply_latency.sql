-- Seconds from each thread parent to its first and last reply with a decimal-seconds ts.
SELECT f.workspace, f.channel_id, f.page_no, f.pos, coalesce(f.ts_s, 'empty-timestamp') AS ts,
  count(r.t)::INTEGER AS timed_replies,
  CASE WHEN count(r.t) > 0 THEN (epoch_us(min(r.t)) - epoch_us(f.event_time)) / 1000000.0 END::DOUBLE AS first_reply_s,
  CASE WHEN count(r.t) > 0 THEN (epoch_us(max(r.t)) - epoch_us(f.event_time)) / 1000000.0 END::DOUBLE AS last_reply_s
FROM ({{history_message_facts}}) f
JOIN (SELECT workspace, channel_id, page_no, pos,
             CASE WHEN regexp_full_match(ts, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
                  THEN make_timestamp(CAST(CAST(ts AS DECIMAL(20,6)) * 1000000 AS BIGINT)) END AS t
      FROM ({{message_replies}})) r
  ON r.workspace = f.workspace AND r.channel_id = f.channel_id AND r.page_no = f.page_no AND r.pos = f.pos
WHERE f.is_message
GROUP BY f.workspace, f.channel_id, f.page_no, f.pos, f.ts_s, f.event_time
