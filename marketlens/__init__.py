"""marketlens: end-of-day market data and news analytics on Apache Spark.

The package turns raw feed landings (company profiles, previous-day price bars,
news articles) into replay-safe bronze, silver and gold tables, answers the
research assistant's tool calls in bulk, keeps a change log of the silver
tables, and searches the news corpus by vector similarity or keyword.

Layout:

* ``sources``   -- landing readers with declared schemas and versioned table storage
* ``functions`` -- reusable column expressions (rounding, JSON checks, vectors)
* ``operators`` -- pure ``DataFrame -> DataFrame`` operators, one module per domain
* ``plans``     -- jobs that wire operators to the landing tables, one per result
* ``streaming`` -- Structured Streaming versions of the ingestion and capture jobs
"""

__version__ = "0.1.0"
