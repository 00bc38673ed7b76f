"""Audit the quality of web-analytics events and measure the impact of bad records on conversion."""

__version__ = "0.1.0"
