"""NumPy kernels that run inside Spark tasks, each on one block of rows.

They are pickled by value and shipped with the job, so executors need only NumPy and PyArrow. To keep it
that way, modules here must not import from the rest of starcast.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
