"""tallyhouse: a Spark-native loader and checker for a small e-commerce warehouse.

Daily customer, product and order feeds are cleaned, typed and merged into two
type-1 dimensions and one order fact table; quality checks and order-volume
reports run on the result.  Everything is expressed as DataFrame / Spark SQL
work so that it scales from a laptop to a cluster.
"""

from tallyhouse.session import configure, work_root

__all__ = ["configure", "work_root"]
