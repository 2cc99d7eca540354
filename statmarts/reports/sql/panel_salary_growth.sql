SELECT yearid, avg_salary_millions, event
FROM ${mart_salary_by_year}
LEFT JOIN (VALUES (1994, 'Strike'), (2002, 'CBA'), (2011, 'CBA')) AS events(year, event)
       ON year = yearid
