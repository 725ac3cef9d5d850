"""adkpi: advertising-spend KPIs on Spark.

Loads landed CSV deliveries of ad spend, replaces restated rows by business
key while recording lineage, and rolls the stored rows up into daily facts
and KPIs (spend, conversions, revenue, CAC, ROAS), date-range metrics and
period comparisons.  Everything is expressed with DataFrames, Spark SQL
functions and Structured Streaming, so Catalyst plans the work and the same
code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
