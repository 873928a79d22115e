"""Predictive models for sentiment, ratings, resolution time, account lapses and revenue.

Each `train_*` function saves its model to a warehouse, and the matching `predict_*` function loads
it to score new rows. Each job trains on historical data and scores later data.
"""
