"""Named jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

They bind the generic operators to the shop database, the warehouse catalog export
and the logs, with the parameters a team runs them with. Where a job's result can
be stated in SQL, the module beside it holds that SQL as a constant (DuckDB syntax,
tables as views under their names) so tests can compare the two.
"""
