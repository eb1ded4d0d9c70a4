SELECT p.season, p.game_type, g.game_idx, p.play_idx, p.game_id, g.n_plays, p.event_id, p.event_type,
       p.period, p.time_in_period
FROM plays p
JOIN (SELECT game_id, n_plays,
             CAST(row_number() OVER (PARTITION BY season, game_type ORDER BY game_id) - 1 AS INTEGER) AS game_idx
      FROM games) g ON g.game_id = p.game_id
