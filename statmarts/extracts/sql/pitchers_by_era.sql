SELECT row_number() OVER (ORDER BY era NULLS FIRST, playerid) AS row_no, playerid, era
FROM ${mart_career_pitching}
