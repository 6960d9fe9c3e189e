"""Employer alias groups: company-name variants joined into one employer.

Names are linked when their normalised keys match (Unicode NFC, outer white
space trimmed, inner runs collapsed to one space, case folded) or when rows of
both carry the same company URL.  Groups are the connected components of
those links, however long the chains.  The graph is bipartite: every name
links to a key node and to its URL nodes, so a key or URL shared by many
names adds one edge per name rather than one per pair of names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobframe.operators.components import component_roots

# Node ids carry a kind prefix, so every company name ('0') sorts before
# every URL ('2') node, and a component's smallest node is its smallest name
# in code-point order.
NAME, URL = "0", "2"


def name_key(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def company_alias_groups(raw: DataFrame) -> DataFrame:
    named = raw.filter(F.col("company").isNotNull() & (F.col("company") != F.lit("")))
    counts = named.groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
    # Names with equal keys are one group from the start: a grouped minimum
    # replaces the name-key-name hops, so the iterative part only follows
    # shared URLs.
    keyed = counts.select("company", name_key_udf("company").alias("key"))
    reps = keyed.groupBy("key").agg(F.min("company").alias("rep"))
    names = keyed.join(reps, "key").select("company", "rep")
    url_edges = (
        named.filter(F.col("company_url").isNotNull())
        .select("company", "company_url")
        .distinct()
        .join(names, "company")
        .select(F.concat(F.lit(NAME), "rep").alias("a"), F.concat(F.lit(URL), "company_url").alias("b"))
        .distinct()
    )
    roots = component_roots(url_edges).filter(F.col("node").startswith(NAME)).select(
        F.expr("substring(node, 2)").alias("rep"), F.expr("substring(root, 2)").alias("root")
    )
    member = names.join(roots, "rep", "left").select(
        "company", F.coalesce(F.col("root"), F.col("rep")).alias("group_name")
    )
    joined = counts.join(member, "company")
    groups = joined.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("group_size"), F.sum("rows").cast("long").alias("postings")
    )
    return joined.join(groups, "group_name").select("company", "group_name", "group_size", "postings")
