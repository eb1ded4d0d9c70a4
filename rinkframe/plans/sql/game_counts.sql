SELECT season, game_type, count(*) AS games,
       count(*) FILTER (WHERE n_plays = 0) AS games_without_plays,
       CAST(sum(n_plays) AS BIGINT) AS plays
FROM games GROUP BY season, game_type
