"""candlewick: price-series analytics on Spark.

Decodes landed candle and quote payloads into tables, cleans vendor bar files,
computes returns and trailing statistics, derives moving-average crossover,
momentum and label-driven signals, and turns any signal column into positions,
equity curves and directional-accuracy scores for many series at once.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions.  Per-series order-dependent work (returns, trailing
windows, running account state) is split into fixed-size row chunks so that a
single very long series is processed by many tasks, not one.
"""

__version__ = "0.1.0"
