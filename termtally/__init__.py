"""termtally: per-semester timetable and room-use analytics on Apache Spark.

The library reads class and department schedule exports (raw comma-separated
lines or already split records), cleans them with fixed business rules, and
answers per-semester questions: the most popular course, the buildings in use
on the most weekdays, the departments with the fewest rooms, the buildings
inside a capacity band and the busiest weekdays, plus related utilisation,
data-quality, landing, resume and streaming jobs.

Layout:

* ``functions``  column expressions (text rules, day codes, predicates)
* ``sources``    table scans, raw export parsing and the text layouts
* ``operators``  DataFrame -> DataFrame building blocks (filters,
                 projections, aggregates, rankings, graph and sketches)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the first-level aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
