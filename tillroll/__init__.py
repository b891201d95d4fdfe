"""Finance, marketing and customer analytics for online shops, built on PySpark."""

__version__ = "0.1.0"
