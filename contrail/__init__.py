"""contrail: airline-booking analytics as Spark jobs.

The package is organised by role:

* ``functions``  - Column expressions (time keys, exact rounding, ranges, JSON matching).
* ``operators``  - reusable DataFrame operators (skew-safe sequencing, quantified
  comparisons, upserts, integrity checks, top-k).
* ``sources``    - readers and writers: feeds, line protocol, partitioned and sorted
  storage, JDBC, synthetic generators.
* ``plans``      - the queries and jobs themselves, each a function of
  ``(spark, base_dir)`` that reads the operational tables under ``base_dir``.
* ``streaming``  - Structured Streaming versions of the continuous jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
