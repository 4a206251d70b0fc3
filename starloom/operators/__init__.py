"""Generic DataFrame operators with no CRM- or ERP-specific logic.

All are designed for skewed data, where a single key or duplicated row may account for a third of the input.
"""
