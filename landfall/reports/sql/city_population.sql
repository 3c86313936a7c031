SELECT * FROM populations
