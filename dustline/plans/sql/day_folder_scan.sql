FROM staged_rows
