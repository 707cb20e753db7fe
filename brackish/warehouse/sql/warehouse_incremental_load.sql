SELECT table_name, earlier.n_rows AS n_before, later.n_rows - earlier.n_rows AS n_added, later.n_rows AS n_after
FROM {{warehouse_build}} AS earlier
JOIN (WITH readings AS MATERIALIZED {{stored_and_delivered_readings}} FROM {{warehouse_build}}) AS later
    USING (table_name)
