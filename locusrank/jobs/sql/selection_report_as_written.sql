WITH counts AS ($network_counts_as_written)
FROM ($report_rows)
