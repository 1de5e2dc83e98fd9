"""Forecasting and segmentation models built with Spark ML."""
