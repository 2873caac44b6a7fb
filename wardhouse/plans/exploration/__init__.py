"""Exploratory queries on a lake directory, each a short function of ``(spark, lake_dir)``."""
