"""Cleaning, auditing and reporting for a retailer's order, customer and catalog exports."""

__version__ = "0.2.0"
