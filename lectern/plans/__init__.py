"""End-to-end queries over a folder of tables: each function takes (spark, folder) and returns a DataFrame.

Next to each query sits its reference SQL (a ``*_SQL`` constant over the same tables, registered
as views under their names), used by the tests to check the DataFrame plan against an
independent engine.
"""
