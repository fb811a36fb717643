"""Listings search and faceting on Spark.

Cleans raw listing lines into a properties and a hosts collection, builds
postings tables for them, and answers ranked text, boolean, range, geo and
facet queries as Spark DataFrames.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the code of Python UDFs with the tasks, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
