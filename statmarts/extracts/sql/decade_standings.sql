SELECT row_number() OVER (ORDER BY decade DESC, total_wins DESC NULLS LAST,
                                   franchid NULLS FIRST) AS row_no,
       decade, franchid, total_wins
FROM ${mart_team_wins_by_decade}
