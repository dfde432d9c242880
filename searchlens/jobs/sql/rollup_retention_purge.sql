FROM rollup_archive WHERE metric_date >= DATE '2023-11-05'
