"""Spark jobs for property-sale records from an open-data feed.

The package ingests the feed (paged JSON, XML, message topics), types and
deduplicates the sale records, summarises prices, fits a ridge price model
and builds the dashboard's reports.  Every operator is a function over
DataFrames, so it composes with ``DataFrame.transform`` and leaves physical
planning to Catalyst.
"""

__version__ = "0.1.0"
