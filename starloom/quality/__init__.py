"""Data quality audits that report source data issues and how the cleansing rules and joins handle them."""
