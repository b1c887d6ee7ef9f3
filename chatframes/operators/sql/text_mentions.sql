SELECT workspace, channel_id, page_no, pos, text_mentions AS mentions FROM ({{history_message_facts}})
