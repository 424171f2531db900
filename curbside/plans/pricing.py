"""Ride pricing model: predict a ride's gross amount from its duration and
distance, and flag rides priced far from the prediction.

Shared-vehicle prices are close to an unlock fee plus per-minute and
per-kilometre rates, so a linear model fits.  The training set holds the
rides with a start, an end not before the start, a distance and an amount.
The fit uses the Huber loss, so the placeholder amounts and refunds in the
feed (999.99, negatives) pull the line far less than squared loss would.
A ride is flagged when its residual exceeds ``k`` robust standard
deviations (1.4826 x the median absolute residual, from a quantile sketch),
with a small floor for feeds whose prices are almost exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("duration_min", "distance_km")
FLAG_SIGMAS = 4.0
MIN_TOLERANCE = 0.5
MAD_TO_SIGMA = 1.4826


def ride_features(rides: DataFrame) -> DataFrame:
    """ride_id, duration_min, distance_km, gross_amount of every stored ride."""
    duration = (F.unix_micros("time_ride_end") - F.unix_micros("time_ride_start")) / F.lit(60_000_000)
    return rides.select("ride_id", duration.alias("duration_min"),
                        F.col("distance").alias("distance_km"), "gross_amount")


def _usable(features: DataFrame) -> DataFrame:
    return features.where(F.col("duration_min").isNotNull() & (F.col("duration_min") >= 0)
                          & F.col("distance_km").isNotNull() & F.col("gross_amount").isNotNull()
                          & ~F.isnan("gross_amount"))


@dataclass
class PriceModel:
    model: LinearRegressionModel
    tolerance: float

    @property
    def intercept(self) -> float:
        return float(self.model.intercept)

    @property
    def coefficients(self) -> list[float]:
        return [float(c) for c in self.model.coefficients]


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features", handleInvalid="skip")


def fit_price_model(features: DataFrame, flag_sigmas: float = FLAG_SIGMAS) -> PriceModel:
    """Fit the robust linear price model and its flagging tolerance."""
    train = _assembler().transform(_usable(features))
    lr = LinearRegression(featuresCol="_features", labelCol="gross_amount",
                          predictionCol="_predicted", loss="huber", regParam=0.0,
                          maxIter=100)
    model = lr.fit(train)
    residuals = model.transform(train).select(
        F.abs(F.col("gross_amount") - F.col("_predicted")).alias("r"))
    mad = residuals.agg(F.percentile_approx("r", 0.5, 10_000).alias("m")).first()["m"] or 0.0
    tolerance = max(MIN_TOLERANCE, flag_sigmas * MAD_TO_SIGMA * float(mad))
    return PriceModel(model, tolerance)


def score_rides(features: DataFrame, fitted: PriceModel) -> DataFrame:
    """Every ride with its predicted amount, residual and flag.

    Rides without usable features keep NULL prediction and are not flagged.
    """
    coef = fitted.coefficients
    predicted = (F.lit(fitted.intercept) + F.lit(coef[0]) * F.col("duration_min")
                 + F.lit(coef[1]) * F.col("distance_km"))
    usable = (F.col("duration_min").isNotNull() & (F.col("duration_min") >= 0)
              & F.col("distance_km").isNotNull())
    scored = features.withColumn("predicted_amount", F.when(usable, predicted))
    residual = F.col("gross_amount") - F.col("predicted_amount")
    return scored.select(
        "ride_id", "duration_min", "distance_km", "gross_amount", "predicted_amount",
        residual.alias("residual"),
        F.coalesce(F.abs(residual) > F.lit(fitted.tolerance), F.lit(False)).alias("flagged"))


def ride_revenue_model(rides: DataFrame) -> DataFrame:
    """Fit on the stored rides and score every one of them."""
    features = ride_features(rides)
    return score_rides(features, fit_price_model(features))
