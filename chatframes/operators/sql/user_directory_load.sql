SELECT workspace, page_no, pos, id, team_id, name, deleted, is_bot, is_admin, is_owner, is_primary_owner,
       bot_id, "user", first_name, real_name, last_name, display_name, email, status_text, status_emoji,
       title, skype, phone, image_72
FROM ({{user_records}}) WHERE valid
