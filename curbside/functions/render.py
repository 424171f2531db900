"""Rendering values as report text, with built-in column functions only.

* Numbers: the shortest decimal that reads back as the same double, with
  ``.0`` on whole numbers, and exponent form (``1e-05``, ``1.5e+16``) exactly
  when the decimal exponent is below -4 or at least 16 -- the usual
  "shortest round-trip" float text.  Spark's own cast prints ``5.0E-4`` and
  ``1.0E7`` instead, and is not always the shortest.
* Times: ISO 8601 in UTC, ``YYYY-MM-DDTHH:MM:SS+00:00``, with six fraction
  digits only when the microseconds are not zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sci(x: Column, digits: Column) -> Column:
    """``x`` in exponent form with ``digits`` significant digits, correctly
    rounded."""
    return F.printf(F.concat(F.lit("%."), (digits - 1).cast("string"), F.lit("e")), x)


def _digit_count(text: Column) -> Column:
    """Significant digits of a number's text (Spark's cast, ``1.25E-4``)."""
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+", "")
    return F.length(F.regexp_replace(digits, r"0+$", ""))


def _shortest_sci(x: Column, m: Column) -> Column:
    """Exponent form with the fewest digits that reads back as ``x``.

    Spark's text of a double reads back exactly with ``m`` digits, but may
    carry a digit or two more than needed.  The correctly rounded p-digit
    value is the nearest p-digit decimal, so if any p-digit text reads back,
    it does; trying ``m - 2``, ``m - 1`` and ``m`` digits finds the shortest.
    """
    candidates = [F.greatest(m - 2, F.lit(1)), F.greatest(m - 1, F.lit(1))]
    return F.coalesce(*[F.when(_sci(x, p).cast("double") == x, _sci(x, p)) for p in candidates],
                      _sci(x, m))


def _layout(x: Column, digits: Column, exponent: Column) -> Column:
    """Python-style layout of ``digits`` (no trailing zeros) times
    10^(``exponent``) relative to the first digit."""
    n = F.length(digits)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    sci_mantissa = F.when(n == 1, digits).otherwise(
        F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), digits.substr(F.lit(2), n - 1)))
    exp_text = F.concat(F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.format_string("%02d", F.abs(exponent)))
    sci_text = F.concat(sign, sci_mantissa, F.lit("e"), exp_text)
    int_text = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exponent - n + 1, F.lit(0))),
                        F.lit(".0"))
    mid_text = F.concat(digits.substr(F.lit(1), exponent + 1), F.lit("."),
                        digits.substr(exponent + 2, n))
    small_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-exponent - 1, F.lit(0))),
                          digits)
    positional = F.concat(sign, F.when(exponent >= n - 1, int_text)
                                  .when(exponent >= 0, mid_text).otherwise(small_text))
    text = F.when((exponent < -4) | (exponent >= 16), sci_text).otherwise(positional)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(F.isnan(x), F.lit("nan"))
             .when(x == float("inf"), F.lit("inf"))
             .when(x == float("-inf"), F.lit("-inf"))
             .when(x == 0.0, F.when(x.cast("string").startswith("-"), F.lit("-0.0"))
                              .otherwise(F.lit("0.0")))
             .otherwise(text))


def with_float_text(df: DataFrame, targets: dict[str, str | Column]) -> DataFrame:
    """Add a shortest round-trip text column for each ``{out: double}``.

    The work is split over a few projections, each reading the previous
    one's columns, so every step stays small in generated code; Catalyst
    keeps such projections apart instead of inlining costly expressions
    many times.
    """
    out = df
    temp: list[str] = []
    for i, (name, source) in enumerate(targets.items()):
        src = F.col(source) if isinstance(source, str) else source
        x, m, s, d, e = (f"_ft{i}_{part}" for part in ("x", "m", "s", "d", "e"))
        out = out.withColumn(x, src.cast("double"))
        out = out.withColumn(m, _digit_count(F.col(x).cast("string")))
        out = out.withColumn(s, F.when(F.col(m) > 0, _shortest_sci(F.col(x), F.col(m))))
        mantissa = F.regexp_replace(F.regexp_extract(F.col(s), r"^-?([0-9.]+)e", 1), r"\.", "")
        out = out.withColumn(d, F.regexp_replace(mantissa, r"0+$", ""))
        out = out.withColumn(e, F.regexp_extract(F.col(s), r"e([+-][0-9]+)$", 1).cast("int"))
        out = out.withColumn(name, _layout(F.col(x), F.col(d), F.col(e)))
        temp += [x, m, s, d, e]
    return out.drop(*temp)


def iso_utc_text(col: Column) -> Column:
    """ISO 8601 UTC text of a timestamp; NULL stays NULL.

    Assumes the session zone is UTC (``curbside.session.use_utc``).
    """
    micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
                      ).otherwise(F.lit(""))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")))


def point(lat: Column, lng: Column) -> Column:
    """A point struct that is present even when both fields are NULL."""
    return F.struct(lat.cast("double").alias("latitude"), lng.cast("double").alias("longitude"))
