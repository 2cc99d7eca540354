SELECT * FROM ${mart_career_pitching}
