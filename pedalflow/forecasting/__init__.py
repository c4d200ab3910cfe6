"""Demand forecasting for multiple daily time series: training, prediction, backtesting and model refresh."""
