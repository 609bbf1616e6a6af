"""salesyard: a Spark-native sales warehouse.

Raw CRM and ERP extracts land in a bronze layer, are checked and cleansed into
silver tables, are modelled as a star schema (customers, products, sales) in a
gold layer, and feed business reports: key measures, rankings, trends, running
totals, year-over-year comparisons, category shares, segments, and customer and
product reports.

Every step is a DataFrame transformation, so Catalyst and adaptive query
execution choose the physical plan and the same code runs on a laptop or a
large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
