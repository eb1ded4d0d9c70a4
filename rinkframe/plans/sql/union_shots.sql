SELECT * FROM union_rows
