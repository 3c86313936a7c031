SELECT * FROM seasonal
