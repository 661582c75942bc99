"""Ready-made queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Queries that store tables, exports or a model keep them under ``output``. Without one, they use a new place in the
shared folder that lasts until the application exits.

The ``*_sql`` modules state the same results in plain DuckDB SQL, and the tests hold the queries to them.
"""
