"""nextcart: basket analytics and next-basket recommendation on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``nextcart.operators``),
table readers and writers (``nextcart.sources``), column expressions
(``nextcart.functions``), end-to-end jobs over a folder of raw tables
(``nextcart.plans``) and a micro-batch request scorer (``nextcart.streaming``).
"""

__version__ = "0.1.0"
