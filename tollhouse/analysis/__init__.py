"""Study analyses, dashboard chart datasets, and data profiling for raw and deduplicated trips.

Functions that accept ``by`` compute separate results for each value of those columns, for example per reader.
"""
