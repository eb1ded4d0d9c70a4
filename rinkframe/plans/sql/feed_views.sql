-- Shared definitions of the current games, plays, player dimension and shot
-- table, written in DuckDB SQL over the raw feed tables.
checked AS (
  SELECT file_name, game_id, season, fetched_at, status, body,
         CASE
           WHEN status = 404 THEN 'not_found'
           WHEN status <> 200 THEN 'failed'
           WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                AND json_type(body, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                AND CAST(json_extract(body, '$.id') AS DOUBLE) = CAST(game_id AS DOUBLE)
             THEN 'valid'
           ELSE 'invalid'
         END AS verdict
  FROM game_feed
),
latest AS (
  SELECT game_id,
         max(fetched_at) FILTER (WHERE verdict = 'valid') AS latest_at,
         count(*) AS fetch_count
  FROM checked
  GROUP BY game_id
),
games AS (
  SELECT DISTINCT ON (c.game_id)
         c.game_id, c.file_name, c.season,
         substr(CAST(c.game_id AS VARCHAR), 5, 2) AS game_type,
         c.fetched_at, c.body, l.fetch_count,
         json_extract_string(c.body, '$.gameState') AS game_state,
         CASE WHEN json_type(c.body, '$.plays') = 'ARRAY'
              THEN CAST(json_array_length(c.body, '$.plays') AS INTEGER) ELSE 0 END AS n_plays
  FROM checked c
  JOIN latest l ON c.game_id = l.game_id AND c.fetched_at = l.latest_at
  WHERE c.verdict = 'valid'
),
player_valid AS (
  SELECT * FROM player_feed
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
players AS (
  SELECT DISTINCT ON (v.player_id)
         v.player_id,
         json_extract_string(v.body, '$.firstName.default') AS first_name,
         json_extract_string(v.body, '$.lastName.default') AS last_name,
         json_extract_string(v.body, '$.position') AS position,
         CASE WHEN json_type(v.body, '$.currentTeamId') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(v.body, '$.currentTeamId') AS BIGINT) END AS team_id,
         v.fetched_at
  FROM player_valid v
  JOIN (SELECT player_id, max(fetched_at) AS m FROM player_valid GROUP BY player_id) x
    ON v.player_id = x.player_id AND v.fetched_at = x.m
),
raw_plays AS (
  SELECT g.season, g.game_type, g.game_id,
         CAST(json_extract(g.body, '$.homeTeam.id') AS BIGINT) AS home_team_id,
         CAST(json_extract(g.body, '$.awayTeam.id') AS BIGINT) AS away_team_id,
         json_extract_string(g.body, '$.homeTeam.name.default') AS home_team,
         json_extract_string(g.body, '$.awayTeam.name.default') AS away_team,
         CAST(json_extract(g.body, '$.plays') AS JSON[]) AS play_list
  FROM games g
  WHERE json_type(g.body, '$.plays') = 'ARRAY'
),
play_rows AS (
  SELECT season, game_type, game_id, home_team_id, away_team_id, home_team, away_team,
         unnest(play_list) AS p,
         CAST(generate_subscripts(play_list, 1) - 1 AS INTEGER) AS play_idx
  FROM raw_plays
),
plays AS (
  SELECT season, game_type, game_id, play_idx, home_team_id, away_team_id, home_team, away_team,
         CAST(json_extract(p, '$.eventId') AS BIGINT) AS event_id,
         CAST(json_extract(p, '$.sortOrder') AS INTEGER) AS sort_order,
         json_extract_string(p, '$.timeInPeriod') AS time_in_period,
         CAST(json_extract(p, '$.periodDescriptor.number') AS INTEGER) AS period,
         json_extract_string(p, '$.situationCode') AS situation_code,
         json_extract_string(p, '$.typeDescKey') AS event_type,
         CAST(json_extract(p, '$.details.eventOwnerTeamId') AS BIGINT) AS owner_team_id,
         CAST(json_extract(p, '$.details.xCoord') AS DOUBLE) AS x,
         CAST(json_extract(p, '$.details.yCoord') AS DOUBLE) AS y,
         json_extract_string(p, '$.details.shotType') AS shot_type,
         coalesce(CAST(json_extract(p, '$.details.shootingPlayerId') AS BIGINT),
                  CAST(json_extract(p, '$.details.scoringPlayerId') AS BIGINT)) AS shooter_id,
         CAST(json_extract(p, '$.details.goalieInNetId') AS BIGINT) AS goalie_id
  FROM play_rows
),
team_shots AS (
  SELECT *,
         coalesce(owner_team_id = home_team_id, false) AS is_home,
         CASE WHEN coalesce(owner_team_id = home_team_id, false) THEN home_team ELSE away_team END AS team,
         CASE
           WHEN NOT coalesce(regexp_matches(situation_code, '^[0-9]{4}'), false) THEN 'Unknown'
           WHEN substr(situation_code, 2, 1) = substr(situation_code, 3, 1) THEN 'Even Strength'
           WHEN coalesce(CASE WHEN substr(situation_code, 2, 1) > substr(situation_code, 3, 1)
                              THEN owner_team_id = away_team_id ELSE owner_team_id = home_team_id END, false)
                AND (CASE WHEN substr(situation_code, 2, 1) > substr(situation_code, 3, 1)
                          THEN substr(situation_code, 1, 1) ELSE substr(situation_code, 4, 1) END) = '1'
             THEN 'Power Play'
           WHEN coalesce(CASE WHEN substr(situation_code, 2, 1) > substr(situation_code, 3, 1)
                              THEN owner_team_id = away_team_id ELSE owner_team_id = home_team_id END, false)
             THEN 'Empty Net Power Play'
           ELSE 'Shorthanded'
         END AS strength
  FROM plays
  WHERE event_type IN ('goal', 'shot-on-goal')
),
shots AS (
  SELECT t.season, t.game_type, t.game_id, t.play_idx, t.event_id, t.sort_order, t.time_in_period,
         t.period, t.situation_code, t.event_type, t.owner_team_id, t.is_home, t.team, t.x, t.y,
         t.shooter_id, sp.first_name AS shooter_name, t.goalie_id, gp.first_name AS goalie_name,
         t.shot_type,
         (gp.first_name IS NULL
          OR coalesce(CASE WHEN t.is_home THEN substr(t.situation_code, 1, 1)
                           ELSE substr(t.situation_code, 4, 1) END = '0', false)) AS empty_net,
         t.strength,
         sqrt((abs(t.x) - 89) * (abs(t.x) - 89) + t.y * t.y) AS distance
  FROM team_shots t
  LEFT JOIN players sp ON sp.player_id = t.shooter_id
  LEFT JOIN players gp ON gp.player_id = t.goalie_id
),
half AS (
  SELECT game_id, play_idx, season, game_type, team, is_home, period, event_type,
         y AS "lateral", abs(x) AS depth
  FROM shots
  WHERE x IS NOT NULL AND y IS NOT NULL AND period IS NOT NULL AND period <> 5
    AND CASE WHEN period IN (1, 3) THEN (CASE WHEN is_home THEN x <= 0 ELSE x >= 0 END)
             WHEN period IN (2, 4) THEN (CASE WHEN is_home THEN x >= 0 ELSE x <= 0 END)
             ELSE true END
),
cells AS (
  SELECT *,
         CAST(least(floor(("lateral" + 42.5) / 2), 41) AS INTEGER) AS lat_bin,
         CAST(least(floor(depth / 2), 49) AS INTEGER) AS depth_bin
  FROM half
  WHERE game_type = '02' AND "lateral" >= -42.5 AND "lateral" <= 41.5 AND depth >= 0 AND depth <= 100
),
grid_cells AS (
  SELECT CAST(l.i AS INTEGER) AS lat_bin, CAST(d.j AS INTEGER) AS depth_bin
  FROM range(42) l(i), range(50) d(j)
),
league_rate AS (
  SELECT s.season, gc.lat_bin, gc.depth_bin,
         coalesce(c.n, 0) / (2.0 * s.g) AS rate
  FROM (SELECT season, count(DISTINCT game_id) AS g FROM half WHERE game_type = '02' GROUP BY season) s
  CROSS JOIN grid_cells gc
  LEFT JOIN (SELECT season, lat_bin, depth_bin, count(*) AS n FROM cells GROUP BY ALL) c
    ON c.season = s.season AND c.lat_bin = gc.lat_bin AND c.depth_bin = gc.depth_bin
),
team_rate AS (
  SELECT s.season, s.team, gc.lat_bin, gc.depth_bin,
         coalesce(c.n, 0) / CAST(s.g AS DOUBLE) AS rate
  FROM (SELECT season, team, count(DISTINCT game_id) AS g FROM half WHERE game_type = '02' GROUP BY ALL) s
  CROSS JOIN grid_cells gc
  LEFT JOIN (SELECT season, team, lat_bin, depth_bin, count(*) AS n FROM cells GROUP BY ALL) c
    ON c.season = s.season AND c.team = s.team AND c.lat_bin = gc.lat_bin AND c.depth_bin = gc.depth_bin
),
kernel AS (
  -- Gaussian weights, sigma 1.5, radius 6, normalised to sum 1
  SELECT k, exp(-(k * k) / 4.5) / (SELECT sum(exp(-(m * m) / 4.5)) FROM range(-6, 7) r(m)) AS w
  FROM range(-6, 7) r(k)
),
excess_grid AS (
  SELECT t.season, t.team, t.lat_bin, t.depth_bin, t.rate - l.rate AS excess
  FROM team_rate t JOIN league_rate l USING (season, lat_bin, depth_bin)
),
smooth_depth AS (
  SELECT e.season, e.team, e.lat_bin, d.depth_bin, sum(kn.w * e.excess) AS v
  FROM (SELECT DISTINCT depth_bin FROM grid_cells) d
  CROSS JOIN kernel kn
  JOIN excess_grid e
    ON e.depth_bin = CASE WHEN d.depth_bin + kn.k < 0 THEN -(d.depth_bin + kn.k) - 1
                          WHEN d.depth_bin + kn.k >= 50 THEN 99 - (d.depth_bin + kn.k)
                          ELSE d.depth_bin + kn.k END
  GROUP BY ALL
),
smoothed_grid AS (
  SELECT s.season, s.team, l.lat_bin, s.depth_bin, sum(kn.w * s.v) AS smoothed
  FROM (SELECT DISTINCT lat_bin FROM grid_cells) l
  CROSS JOIN kernel kn
  JOIN smooth_depth s
    ON s.lat_bin = CASE WHEN l.lat_bin + kn.k < 0 THEN -(l.lat_bin + kn.k) - 1
                        WHEN l.lat_bin + kn.k >= 42 THEN 83 - (l.lat_bin + kn.k)
                        ELSE l.lat_bin + kn.k END
  GROUP BY ALL
),
legacy_lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM legacy_shot_lines
),
legacy_fields AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM legacy_lines
  WHERE line_no > 1
    AND file_name IN (SELECT file_name FROM legacy_lines
                      WHERE line_no = 1
                        AND line = 'ID,Sort Order,Time,Period,Event ID,Team,Type,Coordinates,Shooter ID,Goalie ID,Shot Type,Empty Net,Force Type,Home')
),
archive_rows AS (
  SELECT file_name, line_no,
         TRY_CAST(nullif(f[1], '') AS BIGINT) AS game_id,
         TRY_CAST(nullif(f[2], '') AS INTEGER) AS sort_order,
         nullif(f[3], '') AS time_in_period,
         TRY_CAST(nullif(f[4], '') AS INTEGER) AS period,
         TRY_CAST(nullif(f[5], '') AS BIGINT) AS event_id,
         nullif(f[6], '') AS team,
         nullif(f[7], '') AS event_type,
         CASE WHEN regexp_matches(trim(f[8]), '^\(([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), ?([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$')
              THEN CAST(regexp_extract(trim(f[8]), '^\(([^,]*),', 1) AS DOUBLE) END AS x,
         CASE WHEN regexp_matches(trim(f[8]), '^\(([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), ?([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$')
              THEN CAST(trim(regexp_extract(trim(f[8]), ',([^)]*)\)$', 1)) AS DOUBLE) END AS y,
         nullif(f[9], '') AS shooter_name,
         nullif(f[10], '') AS goalie_name,
         nullif(f[11], '') AS shot_type,
         CASE f[12] WHEN 'True' THEN true WHEN 'False' THEN false END AS empty_net,
         nullif(f[13], '') AS strength,
         CASE f[14] WHEN 'True' THEN true WHEN 'False' THEN false END AS is_home
  FROM legacy_fields
),
union_rows AS (
  SELECT 'feed' AS source, season, game_type, game_id, play_idx, CAST(NULL AS VARCHAR) AS file_name,
         CAST(NULL AS INTEGER) AS line_no, event_id, sort_order, time_in_period, period, situation_code,
         event_type, owner_team_id, is_home, team, x, y, shooter_id, shooter_name, goalie_id, goalie_name,
         shot_type, empty_net, strength
  FROM shots
  UNION ALL
  SELECT 'archive', TRY_CAST(substr(CAST(game_id AS VARCHAR), 1, 4) AS INTEGER),
         substr(CAST(game_id AS VARCHAR), 5, 2), game_id, CAST(NULL AS INTEGER), file_name, line_no,
         event_id, sort_order, time_in_period, period, CAST(NULL AS VARCHAR), event_type,
         CAST(NULL AS BIGINT), is_home, team, x, y, CAST(NULL AS BIGINT), shooter_name, CAST(NULL AS BIGINT),
         goalie_name, shot_type, empty_net, strength
  FROM archive_rows
)
