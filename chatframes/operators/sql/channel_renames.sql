SELECT workspace, channel_id, name, name_pos, previous_name FROM (
  SELECT workspace, id AS channel_id, name, unnest(previous_names) AS previous_name,
         generate_subscripts(previous_names, 1) - 1 AS name_pos
  FROM ({{current_channels}})
)
