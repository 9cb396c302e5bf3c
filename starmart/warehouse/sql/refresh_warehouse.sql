SELECT * FROM table_totals
