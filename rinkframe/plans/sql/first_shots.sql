SELECT season, rank, game_id, play_idx, event_id, team, event_type, x, y, shooter_name
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY game_id, play_idx) AS INTEGER) AS rank
      FROM shots)
WHERE rank <= 10
