"""Trend analysis of pairs and words over time.

The year range is limited to 700 years, so regardless of corpus size, a pair's history fits in one
window partition and the totals per language and year can be broadcast.
"""
