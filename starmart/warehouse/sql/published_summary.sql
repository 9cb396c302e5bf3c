SELECT table_name, row_count, row_count AS distinct_keys, packages, total_minutes FROM table_totals
