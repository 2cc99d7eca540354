SELECT playerid, regexp_extract_all(player_name, '[^\pZ\t-\r\x85]+')[-1] AS label
FROM ${player_names}
