SELECT file_name, line_no, game_id, sort_order, time_in_period, period, event_id, team, event_type,
       x, y, shooter_name, goalie_name, shot_type, empty_net, strength, is_home
FROM archive_rows
