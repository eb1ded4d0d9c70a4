, roles AS (
  SELECT r.season, r.game_type, p.event_type AS kind, f.field, coalesce(CAST(json_extract(r.p, '$.details.duration') AS INTEGER), 0) AS minutes,
         CASE f.field WHEN 'shooter' THEN p.shooter_id ELSE CAST(json_extract(r.p, '$.details.' || f.field) AS BIGINT) END AS player_id
  FROM play_rows r JOIN plays p USING (game_id, play_idx)
  JOIN (VALUES ('goal', 'shooter'), ('shot-on-goal', 'shooter'), ('goal', 'assist1PlayerId'), ('goal', 'assist2PlayerId'),
               ('hit', 'hittingPlayerId'), ('blocked-shot', 'blockingPlayerId'), ('takeaway', 'playerId'), ('giveaway', 'playerId'),
               ('faceoff', 'winningPlayerId'), ('faceoff', 'losingPlayerId'), ('penalty', 'committedByPlayerId')) f(kind, field)
    ON f.kind = p.event_type
)
SELECT season, game_type, player_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
       count(*) FILTER (kind = 'goal' AND field = 'shooter') AS goals, count(*) FILTER (field LIKE 'assist%') AS assists,
       count(*) FILTER (kind = 'goal') AS points, count(*) FILTER (field = 'shooter') AS shots,
       count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'blocked-shot') AS blocks,
       count(*) FILTER (kind = 'takeaway') AS takeaways, count(*) FILTER (kind = 'giveaway') AS giveaways,
       count(*) FILTER (field = 'winningPlayerId') AS faceoffs_won, count(*) FILTER (field = 'losingPlayerId') AS faceoffs_lost,
       CAST(coalesce(sum(minutes) FILTER (kind = 'penalty'), 0) AS BIGINT) AS penalty_minutes
FROM roles LEFT JOIN players USING (player_id)
WHERE player_id IS NOT NULL GROUP BY season, game_type, player_id
