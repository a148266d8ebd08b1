"""Ready-made queries: each takes a session and the folder of input tables and returns a DataFrame.

Beside each module stands a ``*_sql`` module that states the same results in plain DuckDB SQL. The
statements serve as a readable definition of each result, and the tests hold the queries to them.
"""
