SELECT r.season, r.fetches, r.valid, r.invalid, r.not_found, r.failed, r.distinct_games,
       coalesce(s.stored_games, 0) AS stored_games, r.refetched_games
FROM (
  SELECT season, count(*) AS fetches,
         count(*) FILTER (WHERE verdict = 'valid') AS valid,
         count(*) FILTER (WHERE verdict = 'invalid') AS invalid,
         count(*) FILTER (WHERE verdict = 'not_found') AS not_found,
         count(*) FILTER (WHERE verdict = 'failed') AS failed,
         count(DISTINCT game_id) AS distinct_games,
         (SELECT count(*) FROM (SELECT game_id FROM checked c2 WHERE c2.season = c.season AND verdict = 'valid'
                                GROUP BY game_id HAVING count(*) >= 2)) AS refetched_games
  FROM checked c GROUP BY season
) r
LEFT JOIN (SELECT season, count(*) AS stored_games FROM games GROUP BY season) s ON s.season = r.season
