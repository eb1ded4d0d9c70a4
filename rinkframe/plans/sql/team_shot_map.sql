SELECT t.season, t.team, t.lat_bin, t.depth_bin, t.rate AS team_rate, l.rate AS league_rate,
       t.rate - l.rate AS excess, n.smoothed, n.normalized,
       CASE WHEN n.normalized IS NOT NULL THEN CAST(greatest(ceil((n.normalized + 1) * 4.5) - 1, 0) AS INTEGER) END AS band
FROM team_rate t
JOIN league_rate l USING (season, lat_bin, depth_bin)
JOIN (SELECT *, CASE WHEN max(abs(smoothed)) OVER (PARTITION BY season, team) <> 0
                     THEN smoothed / max(abs(smoothed)) OVER (PARTITION BY season, team) END AS normalized
      FROM smoothed_grid) n USING (season, team, lat_bin, depth_bin)
