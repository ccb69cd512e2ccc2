"""Statistical models of the toll's effects.

Spark pre-aggregates trips into model inputs: counts per day, zone or zone pair, or moments per platform.
Input size scales with the number of days and zones, not with the number of trips.
"""
