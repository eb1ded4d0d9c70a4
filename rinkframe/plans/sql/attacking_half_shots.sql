SELECT game_id, play_idx, season, game_type, team, is_home, period, event_type,
       CAST("lateral" AS DOUBLE) AS "lateral", CAST(depth AS DOUBLE) AS depth
FROM half
