"""tillwise: retail invoice-line analytics on Spark.

Loading and cleaning invoice lines, data-quality profiling, sales reports,
feature engineering, customer segmentation, retention classification and
order-value regression, all expressed as Spark DataFrame plans.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (pandas UDF bodies and the helpers they
# call) travel by value, so executors need no copy of this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
