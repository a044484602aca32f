"""orderstar: a two-source order warehouse and its KPI reports, built on Spark.

The library reads the raw tables of a central order database (``erp_*``) and a
desktop order database exported as text (``acc_*``), conforms them, merges
duplicate customers and employees on normalized names, assigns dense surrogate
keys, computes gross order revenue from order lines, and reports delivery and
revenue KPIs. Every step is a DataFrame plan that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
