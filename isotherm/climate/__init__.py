"""Normals, anomalies, trends and records."""
