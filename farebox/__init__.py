"""farebox: transit ridership and fare analytics on Spark.

Tables of riders, modes, routes, stations and trips are read as DataFrames;
reports, maintained summaries, data-quality checks, feed ingestion and
streaming maintenance are plain DataFrame jobs that Catalyst plans and
Spark distributes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
