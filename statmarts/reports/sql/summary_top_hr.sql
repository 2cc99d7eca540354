SELECT rank, player_name, career_hr FROM ${mart_hr_leaders} WHERE rank <= 5
