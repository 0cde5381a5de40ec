"""Oil and gas well production analytics on Apache Spark.

The package consolidates inconsistent, overlapping sources of monthly well reports into one fact
table and publishes production, ranking, decline and data-quality tables from it.
"""

from wellbook.settings import CompanyRule, Factors, Scope, Settings

__all__ = ["CompanyRule", "Factors", "Scope", "Settings"]
