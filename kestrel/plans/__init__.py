"""Jobs over a folder of tables: each public function takes ``(spark, tables_dir)``
and returns the job's result DataFrame. Where a job's result can be stated in
SQL, the module holds that SQL as a constant beside it, written for DuckDB over
the same tables registered as views under their table names."""
