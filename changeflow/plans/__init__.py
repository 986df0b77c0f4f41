"""The jobs: each a function of (spark, folder holding the table set) returning a DataFrame.

``goods``, ``docs`` and ``stock`` apply change logs to their tables; ``reports`` reads
and checks them; the ``*_sql`` modules hold DuckDB SQL stating what the jobs return,
used by the tests.
"""
