WITH counts AS ($linked_counts)
FROM ($report_rows)
