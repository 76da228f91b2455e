"""tributary: change-data-capture replication and JSON-stream ETL on Spark.

The library turns logs of change messages and JSON events into the tables they
describe (a wide-row table, a search-document index, a flat change feed) and
into monitoring views over them.  Every operator is a DataFrame -> DataFrame
function, so the same code serves batch backfills and Structured Streaming
micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
