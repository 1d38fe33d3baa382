"""DataFrame-to-DataFrame transformations.

``by`` lists the key columns of a series; if empty, the whole table is a single series. Null is a valid
key value. ``order`` lists the sort columns (ascending, nulls last), which together must uniquely identify
a row within its series.
"""
