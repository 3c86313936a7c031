SELECT * EXCLUDE (file_month, cicid, stay, visa, travel_mode, season) FROM admissions
