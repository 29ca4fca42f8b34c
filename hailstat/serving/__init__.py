"""Serving layer for dashboards: warehouse queries and database exports."""
