SELECT * FROM batting
