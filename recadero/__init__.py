"""A dimensional warehouse and process analytics for courier businesses, on Apache Spark."""

__version__ = "0.1.0"
