SELECT player_name, career_hr, batting_avg, career_hits,
       CASE WHEN career_hr >= 500
            THEN regexp_extract_all(player_name, '[^\pZ\t-\r\x85]+')[-1] END AS label
FROM ${mart_hof_batters}
WHERE batting_avg IS NOT NULL AND career_hr > 0
