SELECT workspace, mentioned, n / sum(n) OVER () AS share_estimate FROM (
  SELECT workspace, mentioned, count(*)::DOUBLE AS n
  FROM (SELECT workspace, unnest(all_mentions) AS mentioned FROM ({{history_message_facts}}) WHERE is_message)
  GROUP BY ALL
) QUALIFY share_estimate >= 0.001
