SELECT
    x, y, x_slot - 1 AS row_index, y_slot - 1 AS col_index, r,
    printf('%.2f', r) AS label, coalesce(abs(r) > 0.5, false) AS strong
FROM week_correlation
