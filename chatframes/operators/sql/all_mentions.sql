SELECT workspace, channel_id, page_no, pos, all_mentions AS mentions, len(all_mentions)::INTEGER AS mention_count
FROM ({{history_message_facts}})
