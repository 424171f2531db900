"""Vehicles linked through shared QR codes: connected components.

Vehicles and codes form an undirected bipartite graph (an edge per distinct
(vehicle, code) pair of the stored pickups).  Each vehicle's component is
named by its smallest vehicle id.  Labels propagate by minimum: a code takes
the smallest label of its vehicles, a vehicle the smallest label of its
codes, until no label changes.  Each round is two grouped aggregations with
map-side partial aggregation, so a code shared by very many vehicles (or a
vehicle with very many codes) is reduced before the shuffle.  Each round
also jumps pointers -- a vehicle takes its label's own label -- so labels
travel about twice as far per round along chains of shared codes.  The loop
runs until no label changes, with lineage cut by a checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import shared_dir


def qr_vehicle_components(pickups: DataFrame) -> DataFrame:
    """One row per non-NULL vehicle of the pickups: component (smallest
    linked vehicle id), vehicles and codes in that component."""
    spark = pickups.sparkSession
    shared_dir(spark)
    edges = (pickups.where(F.col("vehicle_id").isNotNull() & F.col("qr_code").isNotNull())
                    .select("vehicle_id", "qr_code").distinct()
                    .checkpoint(eager=True))
    vehicles = pickups.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    labels = vehicles.select("vehicle_id", F.col("vehicle_id").alias("label")).checkpoint(eager=True)

    while True:
        code_labels = (edges.join(labels, "vehicle_id")
                            .groupBy("qr_code").agg(F.min("label").alias("code_label")))
        offered = (edges.join(code_labels, "qr_code")
                        .groupBy("vehicle_id").agg(F.min("code_label").alias("offer")))
        stepped = (labels.join(offered, "vehicle_id", "left")
                         .select("vehicle_id", F.col("label").alias("_old"),
                                 F.least(F.col("label"), F.coalesce("offer", F.col("label")))
                                  .alias("label")))
        # Pointer jump: the label's own label is also a vehicle of the component.
        jumped = stepped.join(
            stepped.select(F.col("vehicle_id").alias("label"), F.col("label").alias("_hop")),
            "label", "left")
        updated = (jumped.select(
            "vehicle_id",
            F.least(F.col("label"), F.coalesce("_hop", F.col("label"))).alias("label"),
            "_old")
            .withColumn("_changed", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint(eager=True))
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break

    sizes = labels.groupBy("label").agg(F.count("*").alias("vehicles"))
    code_counts = (edges.join(labels, "vehicle_id")
                        .select("label", "qr_code").distinct()
                        .groupBy("label").agg(F.count("*").alias("codes")))
    return (labels.join(sizes, "label")
                  .join(code_counts, "label", "left")
                  .select("vehicle_id", F.col("label").alias("component"),
                          F.col("vehicles").cast("long"),
                          F.coalesce("codes", F.lit(0)).cast("long").alias("codes")))
