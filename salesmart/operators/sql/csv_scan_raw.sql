SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, notes)), '') FROM raw_sales
