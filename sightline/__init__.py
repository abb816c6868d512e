"""Stop-and-search analytics on Spark: preparation, summaries, areas, trends and reports."""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (pandas UDFs, grouped fits) are
# shipped with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
