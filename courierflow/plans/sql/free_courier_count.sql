-- free_courier_count: what the job returns, stated in DuckDB over the landed tables.
SELECT count(*) AS free_couriers FROM free_table
