WITH counts AS ($listed_counts)
FROM ($report_rows)
