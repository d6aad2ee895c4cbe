"""Models trained on the store's data. Predictive models are evaluated on held-out rows."""
