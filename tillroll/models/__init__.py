"""Forecasting, estimation and segmentation models fitted to sales data."""
