SELECT * EXCLUDE (total_ms) FROM ({{last_five_runs}})
