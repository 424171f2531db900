"""Spark jobs for a shared-vehicle fleet.

Vehicles are deployed on the street, ridden, then picked up.  The package
imports CSV feeds of rides, deployments and pickups with first-row-wins and
whole-file rules, pairs every deployment with the vehicle's next pickup to
form deployment cycles, and reports for every QR code the highest-revenue
rides of its latest cycle, padded with earlier deployments.

Layout:

* ``sources``    -- reading raw objects and feed tables, parsing CSV records,
                    publishing snapshots and appending to stored tables.
* ``functions``  -- column expressions: distance, time parsing, text rendering.
* ``operators``  -- reusable relational building blocks: first row per key,
                    forward as-of join, interval join, quantiles.
* ``plans``      -- the fleet jobs themselves, DataFrame in, DataFrame out.
* ``streaming``  -- Structured Streaming versions of the imports and reports.
* ``jobs``       -- one function per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
