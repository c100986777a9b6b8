"""Transform hospital admission files into curated, published and masked tables with Spark."""

__version__ = "0.1.0"
