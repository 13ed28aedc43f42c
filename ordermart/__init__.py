"""ordermart: e-commerce order analytics on Spark DataFrames.

Raw order, customer, payment, product and review tables are cleaned,
joined into a staged order table, scored into a customer RFM mart and a
state-by-month sales summary, checked by declarative data rules and
published atomically.  Every operator is a ``DataFrame -> DataFrame``
function; I/O happens at the edges (``sources``, ``plans``, ``streaming``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
