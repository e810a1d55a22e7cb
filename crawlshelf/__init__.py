"""Crawl-data analytics on Spark: build a book catalogue from stored pages, fetch logs and request queues."""

import sys

from pyspark import cloudpickle

from crawlshelf.session import create_session
from crawlshelf.sources.scratch import scratch_scope

# Pickle task functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["create_session", "scratch_scope"]
