SELECT playerid, sum(hr)::BIGINT AS career_hr FROM batting GROUP BY playerid HAVING sum(ab) >= 500
