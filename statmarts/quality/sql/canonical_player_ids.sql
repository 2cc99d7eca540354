WITH RECURSIVE pairs AS MATERIALIZED ${duplicate_people},
links AS (
    SELECT playerid_a AS playerid, playerid_b AS other FROM pairs
    UNION ALL
    SELECT playerid_b, playerid_a FROM pairs
),
chains AS (
    FROM links
    UNION
    SELECT chains.playerid, links.other FROM chains JOIN links ON links.playerid = chains.other
)
SELECT playerid, min(other) AS canonical_id FROM chains WHERE other < playerid GROUP BY playerid
