"""Fund-performance analytics on Spark DataFrames.

The package turns raw market and macroeconomic feeds (daily fund quotes, a
benchmark index, monthly central-bank rates and the raw JSON/XML payloads they
arrive in) into a monthly fact table of nominal, inflation-adjusted and
benchmark-relative returns, and answers leaderboard, chart and what-if
investment questions on top of it.

Layout:

* ``sources``   - fixed raw schemas, table readers, payload decoders and the
  warehouse that appends, versions and publishes tables.
* ``functions`` - column expressions shared by the operators (ticker
  normalisation, exact decimal returns, rounding of compounded products).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: staging,
  monthly returns, leaderboards, curves, quality checks, audits.
* ``plans``     - jobs of ``(spark, tables_dir)`` that read tables and compose
  operators into the results a user asks for.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
