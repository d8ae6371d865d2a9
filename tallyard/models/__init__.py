"""ML models. Each trains on data before a cutoff date, predicts the period after it, and reports evaluation metrics.

Each job publishes its model, predictions and metrics together in its output directory.
"""
