"""Named queries over the landed event tables, one module per domain.

Each query is a function ``(spark, root, **parameters) -> DataFrame`` where
``root`` is the folder holding the landed tables.  Where a query's result
can be stated in plain SQL, a ``*_SQL`` constant beside it states it for
DuckDB over views named like the tables; tests compare the two.
"""
