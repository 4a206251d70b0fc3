"""A PySpark sales data warehouse that builds a star schema and reports from raw CRM and ERP extracts."""

__version__ = "0.1.0"
