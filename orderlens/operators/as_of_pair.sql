-- The two compared dates.
SELECT * FROM (VALUES (DATE '${first}'), (DATE '${second}')) t(as_of_date)
