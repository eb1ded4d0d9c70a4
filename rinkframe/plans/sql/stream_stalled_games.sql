, snapshots AS (
  SELECT DISTINCT game_id, fetched_at, season, coalesce(json_extract_string(body, '$.gameState') = 'LIVE', false) AS is_live,
         TRY_CAST(json_extract(body, '$.homeTeam.score') AS INTEGER) AS home_score,
         TRY_CAST(json_extract(body, '$.awayTeam.score') AS INTEGER) AS away_score
  FROM checked WHERE verdict = 'valid'
), silences AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY game_id ORDER BY fetched_at) AS resumed_at FROM snapshots
)
SELECT game_id, fetched_at AS last_seen_at, season, home_score, away_score, resumed_at
FROM silences
WHERE is_live AND coalesce(resumed_at, (SELECT max(fetched_at) FROM game_feed)) > fetched_at + INTERVAL 3 MINUTE
