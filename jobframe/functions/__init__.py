"""Column expressions: the per-row rules of curation and reporting.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the rules compile into whole-stage code and push down wherever
Catalyst can push them.
"""
