"""The data mart, which aggregates the store for the dashboard, and the dashboard metrics."""
