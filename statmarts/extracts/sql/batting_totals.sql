SELECT playerid, sum(g)::BIGINT AS games, sum(ab)::BIGINT AS at_bats, sum(h)::BIGINT AS hits,
       sum(hr)::BIGINT AS home_runs, sum(rbi)::BIGINT AS rbi, sum(bb)::BIGINT AS walks,
       sum(so)::BIGINT AS strikeouts, sum(h2b)::BIGINT AS doubles, sum(h3b)::BIGINT AS triples,
       sum(sb)::BIGINT AS stolen_bases
FROM batting
GROUP BY playerid
