-- Each timed record once, with the number of times it was delivered.
SELECT * EXCLUDE (source_file, file_time), count(*) AS copies
FROM timed_charges
GROUP BY ALL
