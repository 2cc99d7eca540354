SELECT * FROM ${build_marts}
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'batting', count(*) FROM batting
UNION ALL SELECT 'pitching', count(*) FROM pitching
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'salaries', count(*) FROM salaries
UNION ALL SELECT 'halloffame', count(*) FROM halloffame
UNION ALL SELECT 'awardsplayers', count(*) FROM awardsplayers
