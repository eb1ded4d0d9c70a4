SELECT s.game_id, s.event_id, s.season,
       CAST(json_extract(p, '$.periodDescriptor.number') AS INTEGER) AS period,
       json_extract_string(p, '$.timeInPeriod') AS time_in_period,
       CAST(json_extract(p, '$.details.eventOwnerTeamId') AS BIGINT) AS team_id,
       coalesce(CAST(json_extract(p, '$.details.shootingPlayerId') AS BIGINT),
                CAST(json_extract(p, '$.details.scoringPlayerId') AS BIGINT)) AS scorer_id,
       CAST(json_extract(p, '$.details.homeScore') AS INTEGER) AS home_score,
       CAST(json_extract(p, '$.details.awayScore') AS INTEGER) AS away_score,
       s.fetched_at AS first_seen_at,
       k.game_id IS NULL AS retracted
FROM (
  SELECT DISTINCT ON (game_id, event_id) *
  FROM (
    SELECT *, CAST(json_extract(p, '$.eventId') AS BIGINT) AS event_id
    FROM (
      SELECT game_id, season, fetched_at,
             unnest(CAST(json_extract(body, '$.plays') AS JSON[])) AS p,
             generate_subscripts(CAST(json_extract(body, '$.plays') AS JSON[]), 1) AS place
      FROM checked
      WHERE verdict = 'valid' AND json_type(body, '$.plays') = 'ARRAY'
    )
    WHERE json_extract_string(p, '$.typeDescKey') = 'goal'
  )
  WHERE event_id IS NOT NULL
  ORDER BY game_id, event_id, fetched_at, place
) s
LEFT JOIN (SELECT DISTINCT game_id, event_id FROM plays WHERE event_type = 'goal') k
  ON k.game_id = s.game_id AND k.event_id = s.event_id
