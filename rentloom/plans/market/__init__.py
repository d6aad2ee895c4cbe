"""Time series and spatial reports on rents and listings.

Unpartitioned windows are used only on tables that have been aggregated to one row per day.
"""
