"""Sales star schemas, warehouse loads, reports and models on PySpark."""

__version__ = "0.1.0"
