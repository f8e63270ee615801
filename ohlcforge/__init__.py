"""ohlcforge: candlestick (OHLCV bar) jobs over trade ticks, written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- reading tick tables, store addresses, recorder file catalogues, schema checks.
* ``functions`` -- column expressions (exact floor division, market keys, UTC calendar fields).
* ``operators`` -- DataFrame -> DataFrame building blocks (ordered running totals, bar roll-ups,
  de-duplication, sessions, tick-rule signs, imbalance and runs bars).
* ``plans``     -- named jobs over a folder of tables, each returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
