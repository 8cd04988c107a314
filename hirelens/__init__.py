"""hirelens: job-posting analytics on Spark.

The package turns raw job-board responses and a posting stream into a
deduplicated posting history, resolves reposts and cross-board copies into
one record per role, tracks each role's lifecycle, flags likely ghost
postings, folds extracted skills, scores roles against candidate profiles
and publishes hiring-market reports. Every transform is a DataFrame
function; Catalyst and AQE choose the physical plan.
"""

__version__ = "0.1.0"
