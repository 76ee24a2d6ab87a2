"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Most modules have one function that reduces the lines to a compact base aggregate, and several that
read it more than once. Pass the aggregate through ``tillbook.scratch.materialize`` in between, so
that the lines are scanned only once. Base aggregates store amounts as exact decimals; results use
doubles.
"""
