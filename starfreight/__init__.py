"""starfreight: a PySpark supply-chain analytics engine.

Raw order-line exports are cleaned into a staging table, modelled as a star
schema (date, customer, product, shipping-mode, geography, category and
order-region dimensions with sales, profit and shipping facts), checked,
loaded into a warehouse layout, and summarised as daily series, straight-line
trend forecasts and dashboard KPIs.  Every step is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
