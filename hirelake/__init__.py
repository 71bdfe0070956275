"""hirelake: job-posting analytics on Apache Spark.

The package turns captured job-board data (stored result pages, raw posting
records and legacy batch files) into a cleaned, de-duplicated star schema and
answers hiring-market questions over it.  Every stage is a DataFrame
transformation: callers pass in the session, input paths and parameters, and
importing the package has no side effects.

Subpackages:

* ``functions``  -- Column -> Column rules (JSON payloads, stats line, city,
  experience, skills, identifiers).
* ``sources``    -- readers and writers for the lake zones, legacy batch
  files, stored HTML pages and the warehouse tables.
* ``operators``  -- DataFrame -> DataFrame building blocks: cleaning, the
  dimensional model, job-level analytics, graph components, near-duplicate
  search and text models.
* ``plans``      -- end-to-end jobs: warehouse loads and dashboard reports.
* ``streaming``  -- Structured Streaming versions of the landing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
