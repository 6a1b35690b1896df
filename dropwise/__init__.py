"""dropwise: last-mile delivery analytics on Spark.

RFM scoring of customers and zip codes, blame of late orders on the store or
the delivery vendor, reallocation to the cheapest feasible vendor, driver
loading by rating and vehicle capacity, and cost, delay and capacity reports.
"""

__version__ = "0.1.0"
