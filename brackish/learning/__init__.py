"""Models trained with Spark on sensor readings and social-media posts."""
