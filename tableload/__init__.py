"""tableload: load prepared data into a set of related target tables on Spark.

Operators are DataFrame transformations (``tableload.operators``); jobs that
read, check, write and publish whole loads live in ``tableload.plans`` and
``tableload.streaming``; ``tableload.sources`` reads inputs and keeps the
versioned target tables.
"""

from tableload.spec import Catalog, ForeignKey, TableSpec

__all__ = ["Catalog", "ForeignKey", "TableSpec"]
