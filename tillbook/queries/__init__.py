"""Ready-made queries: each takes a session and a warehouse folder and returns one DataFrame.

A ``Warehouse``, with its own sources, can be given in place of the folder.

A query never changes the folder it is given. One that stands for a writing job runs that job on a
working copy in the scratch folder and returns the outcome.

Each ``*_sql`` module states the results of its neighbour in plain DuckDB SQL, written for clarity
and not for speed. The tests hold the two against each other.
"""
