"""CSV records of delivered objects, split and typed with built-in functions.

Objects arrive as (object_name, body) rows -- from a table of pending
objects, or from files read whole with ``read_objects``.  Each body is split
into records and fields with JVM regular expressions, so the work stays in
whole-stage code and one object is one task (as multi-line CSV is for
Spark's own reader).  The dialect:

* comma separator, one header record (dropped), blank lines are not records;
* a field in double quotes may hold commas and line breaks, and a doubled
  quote inside it is one quote;
* an unquoted empty field is NULL, a quoted empty field is the empty string;
* fields bind to columns by position, whatever the header says.

A record is *bad* -- and makes its whole file fail to import -- when it has
the wrong number of fields, a NULL key, a non-NULL time or number field (the
empty string included) that does not parse, or a quote that is never closed.
Such a quote takes the rest of the object into its field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.parse import parse_number, parse_timestamp
from curbside.session import filesystem, glob_status

# The text inside quotes, doubled quotes included.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# A field whose quote is still open at the end of the object.
UNCLOSED = r'"' + QUOTED_TEXT + r'\z'
# One field: a quoted run (with any stray text after the closing quote), an
# unclosed quote, or an unquoted run up to the next comma.
FIELD = r'(?:"' + QUOTED_TEXT + r'"[^,\r\n]*+|' + UNCLOSED + r'|[^,"\r\n][^,\r\n]*+|)'
# One record: fields separated by commas, starting at a character that is
# not a line break, so blank lines yield nothing.
RECORD = r"(?=[^\r\n])" + FIELD + r"(?:," + FIELD + r")*+"
# Fields of a record, each introduced by a comma (one is prepended), so no
# match is empty and none is skipped.
FIELD_IN_RECORD = r"," + r"(" + FIELD + r")"


def visible_under_prefix(name: Column, prefix: str) -> Column:
    """Object names a bare prefix matches, except hidden or marker files
    (last path segment starting with '_' or '.')."""
    last_segment = F.regexp_extract(name, r"[^/]*$", 0)
    return name.startswith(prefix) & ~last_segment.rlike(r"^[_.]")


def objects_under_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    return objects.where(visible_under_prefix(F.col("object_name"), prefix))


def unquote(field: Column) -> Column:
    """Field text as data: NULL for an unquoted empty field; for a quoted one
    the inner text with doubled quotes collapsed, then any stray text."""
    parts = r'(?s)^"(' + QUOTED_TEXT + r')"?(.*)$'
    inner = F.regexp_replace(F.regexp_extract(field, parts, 1), '""', '"')
    return (F.when(field == "", F.lit(None).cast("string"))
             .when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, parts, 2)))
             .otherwise(field))


def csv_records(objects: DataFrame) -> DataFrame:
    """Every record after the header of every object.

    Input: (object_name, body).  Output: object_name, record_no (1 for the
    first record after the header), fields (array of field texts), unclosed
    (whether the record ends inside a quote).
    """
    raw = objects.select(
        "object_name",
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(RECORD), 0)).alias("pos", "record"))
    split = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD_IN_RECORD), 1)
    return (raw.where(F.col("pos") >= 1)
               .select("object_name", F.col("pos").cast("long").alias("record_no"),
                       F.transform(split, unquote).alias("fields"),
                       F.element_at(split, -1).rlike("^" + UNCLOSED).alias("unclosed")))


def scan_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    """Records of every visible object whose name starts with ``prefix``."""
    return csv_records(objects_under_prefix(objects, prefix))


def _typed(fields: Column, idx: int, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of field ``idx``."""
    raw = F.try_element_at(fields, F.lit(idx + 1))
    if isinstance(dtype, T.TimestampType):
        value = parse_timestamp(raw)
    elif isinstance(dtype, T.DoubleType):
        value = parse_number(raw)
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


def typed_records(records: DataFrame, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Bind fields to ``columns`` by position and flag bad records.

    Output: object_name, record_no, the typed columns, and ``bad``.
    Also ``reason``: the first of field_count, null_key, bad_value that
    applies (NULL for a good record).
    """
    fields = F.col("fields")
    typed, failures = [], []
    for idx, (name, dtype) in enumerate(columns):
        value, failed = _typed(fields, idx, dtype)
        typed.append(value.alias(name))
        failures.append(failed)
    any_failure = F.col("unclosed")
    for failed in failures:
        any_failure = any_failure | failed
    reason = (F.when(F.size(fields) != len(columns), F.lit("field_count"))
               .when(F.try_element_at(fields, F.lit(1)).isNull(), F.lit("null_key"))
               .when(any_failure, F.lit("bad_value")))
    return records.select("object_name", "record_no", *typed,
                          reason.isNotNull().alias("bad"), reason.alias("reason"), "fields")


def read_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Files under ``root`` as (object_name, updated_at, body) rows.

    Each file is read whole (``wholetext``) and named by its path relative
    to ``root``, so prefixes match as they do on an object store: prefix
    ``rides`` matches ``rides/...``, ``rides_old/...`` and ``rides-01.csv``.
    A prefix with no match gives an empty frame.  Only names under the
    prefix are listed (a glob on ``root/prefix*``), which matters on an
    object store holding many other objects.  ``root`` may be relative and
    any name may hold spaces or glob characters.  A file whose path does not
    lie under ``root`` is an error, never left out.
    """
    fs, target = filesystem(spark, root)
    base = fs.makeQualified(target).toUri().getPath().rstrip("/") + "/"
    pattern = f"{_glob_literal(root.rstrip('/'))}/{_glob_literal(prefix)}*"
    if not glob_status(spark, pattern):
        return spark.createDataFrame([], "object_name string, updated_at timestamp, body string")
    df = spark.read.text([pattern, *_skipped_folders(spark, pattern)],
                         wholetext=True, recursiveFileLookup=True)
    # File paths come as encoded URIs; a plus sign stands for itself in them.
    uri = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    name = F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(
        F.raise_error(F.concat(F.lit(f"not under {base}: "), path)))
    return df.select(name.alias("object_name"),
                     F.col("_metadata.file_modification_time").alias("updated_at"),
                     F.col("value").alias("body"))


def _skipped_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders below the matches of ``pattern`` that Spark's file listing
    skips, as their names start with '_' or '.'.  Their files are objects
    like any other, so they are read by naming the folders."""
    found = []
    while glob_status(spark, pattern):
        found += [_glob_literal(status.getPath().toString())
                  for status in glob_status(spark, f"{pattern}/[_.]*") if status.isDirectory()]
        pattern += "/*"
    return found


def _glob_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r"\{}[]*?" else ch for ch in text)
