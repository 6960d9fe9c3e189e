"""Query plans: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.
The plans compose the operators of ``jobframe.operators`` and leave physical
planning (pushdown, pruning, partial aggregation, top-k) to Catalyst.
"""
