"""Prediction, forecasting and segmentation models trained on the sales history."""
