SELECT season, game_type, event_type, count(*) AS plays, count(DISTINCT game_id) AS games
FROM plays GROUP BY season, game_type, event_type
