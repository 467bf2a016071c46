"""starloom: Spark-native building blocks for a supply-chain order warehouse.

The library turns one wide order-line extract into entity sources, staging
tables, profiles, a Type 2 star schema and an accumulating fact, and checks
every step.  Everything is a ``DataFrame -> DataFrame`` operator so that
Catalyst plans the work; jobs in :mod:`starloom.plans` bind the operators to
a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
