SELECT workspace, channel_id, page_no, pos, type, subtype, ts, text, bot_id, attachment_count, reaction_count
FROM ({{legacy_records}}) WHERE valid
