"""The batch jobs. Each takes a session and a data folder, writes its exports and returns its main result.

Beside each module lies a ``*_sql`` module that states the same results in plain DuckDB SQL, as documentation and
as an independent check.
"""
