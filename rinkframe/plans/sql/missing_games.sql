SELECT m.game_id, m.season, m.game_type, m.game_number, m.file_name
FROM (
  SELECT CAST(s.season * 10000000 + CAST(t.gt AS BIGINT) * 100000 + n.num AS BIGINT) AS game_id,
         CAST(s.season AS INTEGER) AS season, t.gt AS game_type, CAST(n.num AS INTEGER) AS game_number,
         'season_' || s.season || '_' || CAST(s.season * 10000000 + CAST(t.gt AS BIGINT) * 100000 + n.num AS BIGINT) || '.json' AS file_name
  FROM range(2016, 2024) s(season), (VALUES ('02'), ('03')) t(gt), range(1, 1300) n(num)
) m
WHERE m.game_id NOT IN (SELECT game_id FROM games)
