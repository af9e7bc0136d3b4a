"""Retail demand and pricing analytics on Spark.

Invoice lines are cleaned and rolled up into a daily SKU-by-country panel
with calendar and rolling features; a boosted-tree demand model is fitted
on all of its rows; a grid of candidate prices is scored to recommend the most
profitable price per series; and recommendations are backtested against
median historical prices on a trailing holdout.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (the workbook
# decoder) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
