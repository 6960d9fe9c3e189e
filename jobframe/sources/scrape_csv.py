"""The scraper's CSV exports: read them as raw postings, write postings back out.

Dialect: a header row, then records each ending in a newline; fields are
comma-separated; a quoted field may hold commas and newlines, with "" for
one quote and \\\\ for one backslash; an unquoted empty field is null and a
quoted empty field is the empty string.  Files differ in column order and
may carry extra columns, so columns bind by header name.

Decoding is expressed with Spark's own string functions on whole-file rows
(as ``spark.read.text(path, wholetext=True)`` yields them): records and
fields are cut with possessive regular expressions, unquoted, and looked up
by their header position.  Everything runs in the JVM, one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from jobframe.schema import POSTING_SCHEMA

# One field: a quoted run (quotes doubled inside) or unquoted text.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|[^",\\n]*+)'
_RECORD = f"({_FIELD}(?:,{_FIELD})*+)(?:\\n|$)"
# A field starts the record or follows a comma (a look-behind, so an empty
# field never swallows the separator of the next one).
_FIELDS_OF_RECORD = f'(?:^|(?<=,))({_QUOTED}|[^",]*+)'


def _decode_fields(raw_fields: Column) -> Column:
    return F.transform(
        raw_fields,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(
                F.replace(F.substring(f, 2, 2**31 - 1).substr(F.lit(1), F.length(f) - 2), F.lit('""'), F.lit('"')),
                F.lit("\\\\"),
                F.lit("\\"),
            ),
        ).when(f == F.lit(""), F.lit(None).cast("string")).otherwise(f),
    )


def fields(record: Column) -> Column:
    """The decoded values of one record."""
    return _decode_fields(F.regexp_extract_all(record, F.lit(_FIELDS_OF_RECORD), 1))


def _bind(header: Column, values: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def _typed(value: Column, kind: DataType) -> Column:
    """The text of a field as a value of its type; null if it is none."""
    if kind.simpleString() == "boolean":
        return F.when(value == F.lit("True"), F.lit(True)).when(value == F.lit("False"), F.lit(False))
    return value if kind.simpleString() == "string" else value.try_cast(kind)


def decode_table(files: DataFrame, schema, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """One row per record of every file, with the columns of ``schema`` bound by header name.

    Doubles parse with ``try_cast``, booleans from True/False, integers with
    ``try_cast``; other columns stay text.  Header names not in ``schema`` are
    ignored and missing ones give null.
    """
    records = F.regexp_extract_all(F.col(body_col), F.lit(_RECORD), 1)
    per_file = files.select(F.col(name_col).alias("file_name"), records.alias("_r"))
    exploded = per_file.select(
        "file_name",
        fields(F.element_at("_r", 1)).alias("_h"),
        F.posexplode("_r").alias("_pos", "_rec"),
    ).filter((F.col("_pos") > 0) & (F.col("_rec") != F.lit("")))
    with_values = exploded.select("file_name", "_h", fields(F.col("_rec")).alias("_v"))
    out = []
    for f in schema.fields:
        out.append(_typed(_bind(F.col("_h"), F.col("_v"), f.name), f.dataType).alias(f.name))
    return with_values.select("file_name", *out)


def decode_files(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """One row per record of every file: ``file_name`` and the 17 posting fields."""
    return decode_table(files, POSTING_SCHEMA, name_col, body_col)


def read_postings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_postings`` wrote to ``path``, with the same columns.

    Files are read record by record, so they may be larger than memory.
    """
    texts = StructType([StructField(f.name, StringType()) for f in schema.fields])
    # No field reads as a single backslash, as they are doubled; so it can stand for null, apart from the empty string.
    rows = spark.read.schema(texts).csv(
        path, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue="\\", maxCharsPerColumn=-1, mode="FAILFAST"
    )
    plain = [F.replace(F.col(f"`{f.name}`"), F.lit("\\\\"), F.lit("\\")) for f in schema.fields]
    return rows.select(*[_typed(v, f.dataType).alias(f.name) for v, f in zip(plain, schema.fields, strict=True)])


def _quote(c: Column) -> Column:
    """A text value in the dialect: quoted, quotes and backslashes doubled; null stays null."""
    doubled = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('""'))
    return F.concat(F.lit('"'), doubled, F.lit('"'))


def encode_records(df: DataFrame) -> DataFrame:
    """One ``value`` per row: the row as a dialect record (without the newline)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t == "string":
            c = _quote(c)
        elif t == "boolean":
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")))
    return df.select(F.concat_ws(",", *cols).alias("value"))


def write_postings(df: DataFrame, path: str) -> None:
    """Write rows as CSV in the scraper's dialect, one header per part file.

    Text values are quoted (quotes and backslashes doubled), numbers are
    written bare, booleans as True/False, and nulls as an unquoted empty
    field, so null and the empty string stay distinct.  Records are built
    with Spark's string functions and written by the text writer; each task
    puts the header line first in its own part file.
    """
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)

    def with_header(batches):
        import pyarrow as pa

        first = True
        for batch in batches:
            if first:
                yield pa.RecordBatch.from_arrays([pa.array([header], type=pa.string())], schema=batch.schema)
                first = False
            yield batch

    encode_records(df).mapInArrow(with_header, "value string").write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(path)
