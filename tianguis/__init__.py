"""tianguis: marketplace listing analytics on Spark DataFrames.

The package turns tables of captured marketplace pages and loosely typed item
records into product cards, sellers, item details and sell listings, applies
the business rules, removes duplicates, converts prices with an as-of
exchange-rate join, reports on data quality and exports new listings
incrementally.

Layout:

* ``functions``  column expressions (identity, rules, URL rules, text edits)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table readers, the NDJSON item reader and the listing store
* ``plans``      end-to-end jobs that read named tables from a folder
* ``streaming``  Structured Streaming variants of the card and export jobs
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "profile", "schemas"]
