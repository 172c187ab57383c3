SELECT table_name, false AS visible_after_stop, row_count FROM table_row_counts WHERE layer <> 'raw'
