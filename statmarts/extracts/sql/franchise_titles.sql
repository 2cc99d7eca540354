SELECT franchid, count(*) FILTER (wswin = 'Y') AS world_series_wins FROM teams GROUP BY franchid
