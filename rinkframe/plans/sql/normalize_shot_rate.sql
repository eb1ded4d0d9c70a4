SELECT season, team, lat_bin, depth_bin, normalized,
       CASE WHEN normalized IS NOT NULL THEN CAST(greatest(ceil((normalized + 1) * 4.5) - 1, 0) AS INTEGER) END AS band
FROM (SELECT *, CASE WHEN max(abs(smoothed)) OVER (PARTITION BY season, team) <> 0
                     THEN smoothed / max(abs(smoothed)) OVER (PARTITION BY season, team) END AS normalized
      FROM smoothed_grid)
