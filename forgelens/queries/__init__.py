"""Ready-made queries: each takes a session and a dataset folder, and returns a DataFrame.

A query that stores tables does so in a fresh place under the session's shared folder, and reads
its result back from there. The `*_SQL` constants state the same results in DuckDB SQL over the
same input tables, and the tests compare the two.
"""
