SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM panel)
UNPIVOT (n_missing FOR column_name IN (COLUMNS(*))) WHERE n_missing > 0
