-- Every date from ${first} to ${last}.
SELECT CAST(DATE '${first}' + CAST(i AS INTEGER) AS DATE) AS as_of_date
FROM range(0, date_diff('day', DATE '${first}', DATE '${last}') + 1) t(i)
