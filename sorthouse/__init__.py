"""Train, evaluate and serve classifiers for customer tables and image folders on Spark."""

__version__ = "0.1.0"
