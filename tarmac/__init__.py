"""tarmac: Spark-native cleaning, profiling, feature engineering and regression.

Column-agnostic DataFrame operators live in :mod:`tarmac.operators`, column
expressions in :mod:`tarmac.functions`, readers for delivered CSV data in
:mod:`tarmac.sources`, the flight arrival-delay recipes that compose them in
:mod:`tarmac.plans`, and Structured Streaming jobs in :mod:`tarmac.streaming`.
"""

__version__ = "0.1.0"
