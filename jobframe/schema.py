"""Schemas of the raw store, the curated table and the landing quarantine."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields a job board returns for one posting, in the scraper's order.
POSTING_FIELDS: tuple[str, ...] = (
    "job_url",
    "site",
    "title",
    "company",
    "company_url",
    "location",
    "job_type",
    "date_posted",
    "interval",
    "min_amount",
    "max_amount",
    "currency",
    "is_remote",
    "num_urgent_words",
    "benefits",
    "emails",
    "description",
)

AMOUNT_FIELDS: tuple[str, ...] = ("min_amount", "max_amount")
BOOLEAN_FIELDS: tuple[str, ...] = ("is_remote",)
STRING_FIELDS: tuple[str, ...] = tuple(
    f for f in POSTING_FIELDS if f not in AMOUNT_FIELDS and f not in BOOLEAN_FIELDS
)


def _field_type(name: str) -> T.DataType:
    if name in AMOUNT_FIELDS:
        return T.DoubleType()
    if name in BOOLEAN_FIELDS:
        return T.BooleanType()
    return T.StringType()


POSTING_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in POSTING_FIELDS])

# Raw store rows: the posting plus where and when it landed.
RAW_SCHEMA = T.StructType(
    POSTING_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# Columns of the curated table, in order.
CURATED_COLUMNS: tuple[str, ...] = (
    "title",
    "company",
    "location",
    "job_type",
    "date_posted",
    "is_remote",
    "num_urgent_words",
    "benefits",
    "description",
    "avg_salary_yearly",
    "is_senior",
    "title_category",
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType(), True),
        T.StructField("company", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("job_type", T.StringType(), True),
        T.StructField("date_posted", T.StringType(), True),
        T.StructField("is_remote", T.BooleanType(), True),
        T.StructField("num_urgent_words", T.StringType(), True),
        T.StructField("benefits", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("avg_salary_yearly", T.DoubleType(), True),
        T.StructField("is_senior", T.IntegerType(), True),
        T.StructField("title_category", T.StringType(), True),
    ]
)

# Lines of a landing file that could not be parsed as a posting.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("text", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

POSTING_WITH_SOURCE = POSTING_FIELDS + ("source_file",)
