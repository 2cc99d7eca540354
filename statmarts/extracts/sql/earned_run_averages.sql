SELECT playerid, round((27 * sum(er) / nullif(sum(ipouts), 0))::DECIMAL(38, 12), 2)::DOUBLE AS era
FROM pitching
GROUP BY playerid
