"""Water-quality warehousing, social-text analytics, rosters and training-data preparation on PySpark."""

__version__ = "0.1.0"
