WITH {{occurrences}}
SELECT * FROM emof
