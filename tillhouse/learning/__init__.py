"""Machine learning models trained on sales and inventory history.

Each has a ``train`` step that returns the fitted model as a small table, and a ``score`` step that
needs only that table, so a saved model can be applied without retraining.
"""
