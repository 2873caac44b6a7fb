"""Facility register jobs: change history, ownership hierarchies, geospatial proximity and name matching."""
