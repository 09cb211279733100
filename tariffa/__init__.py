"""tariffa: a Spark-native warehouse for customs trade declarations.

The package loads raw declaration extracts and CSV uploads into a star schema,
cleans them, builds summaries and marts, ranks risky importers and trade
corridors, measures seasonality and commodity trends, runs data-quality checks
and exports reports.  Every job is a DataFrame plan that Catalyst optimises and
that runs unchanged from a laptop to a large cluster.

Layout:

* ``sources``    reading the stored tables, the calendar and CSV uploads
* ``functions``  shared column expressions (measures, rounding, parsing)
* ``operators``  the relational jobs: staging, summaries, marts, analytics,
                 quality checks, loading rules
* ``plans``      multi-step jobs that write tables and reports
* ``streaming``  Structured Streaming versions of ingestion and summaries
"""

__version__ = "0.1.0"
