-- Flight-list rows with a label; NaN counts as a label.
SELECT * FROM flight_list WHERE tow IS NOT NULL
