"""Report requests: traffic per code, near matches for unknown codes, and
the most requested codes.

Requests name codes as typed or scanned, so exact text decides the status:
case, surrounding spaces and Unicode width all count.  ``lookup_near_matches``
helps support staff by naming the reported code a failed request most
likely meant.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside import schemas
from curbside.plans.report import REPORT_SQL_CTES

TOP_CODES = 20


def qr_lookup_traffic(lookups: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per requested code text: requests, clients, first and last request,
    and the status the report gives it."""
    traffic = (lookups.groupBy("qr_code")
                      .agg(F.count("*").alias("lookups"),
                           F.countDistinct("client").alias("clients"),
                           F.min("requested_at").alias("first_requested"),
                           F.max("requested_at").alias("last_requested")))
    return (traffic.join(statuses.select("qr_code", "status"), "qr_code", "left")
                   .withColumn("status", F.coalesce("status", F.lit(schemas.STATUS_NOT_FOUND))))


@F.pandas_udf(T.StringType())
def normalized_code(codes: pd.Series) -> pd.Series:
    """NFKC form, surrounding white space removed, upper case."""
    return codes.map(lambda c: None if c is None
                     else unicodedata.normalize("NFKC", c).strip().upper())


def lookup_near_matches(lookups: DataFrame, report: DataFrame) -> DataFrame:
    """Requested texts that are not_found, each with the reported codes it
    equals once width, case and surrounding white space are normalised.

    Both sides are reduced to distinct texts before the Python step, so the
    normalisation runs once per distinct text, batched through Arrow.
    """
    reported = report.select(F.col("qr_code").alias("matched_code")).distinct()
    unknown = (lookups.select("qr_code").distinct()
                      .join(report.select("qr_code"), "qr_code", "left_anti"))
    left = unknown.withColumn("_norm", normalized_code("qr_code"))
    right = reported.withColumn("_norm", normalized_code("matched_code"))
    return (left.join(right, "_norm")
                .where(F.col("qr_code") != F.col("matched_code"))
                .select("qr_code", "matched_code"))


def top_looked_up_codes(lookups: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` most requested code texts with their request counts.

    Counting is an aggregation with map-side partial counts, so a hot code
    is summed before the shuffle; the exact counts meet any error bound on
    estimates, and the top ``k`` is taken without a global sort.
    """
    counts = lookups.groupBy("qr_code").agg(F.count("*").cast("double").alias("lookups_estimate"))
    return counts.orderBy(F.col("lookups_estimate").desc(), F.col("qr_code")).limit(k)


# Request traffic stated in SQL (DuckDB dialect), for the tests.
QR_LOOKUP_TRAFFIC_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT q.qr_code, count(*) AS lookups, count(DISTINCT client) AS clients,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested,
       coalesce(min(s.status), 'not_found') AS status
FROM qr_lookups q LEFT JOIN statuses s ON s.qr_code = q.qr_code
GROUP BY q.qr_code"""
