"""Forecasting models: baselines, recursive one-day-ahead models, boosted trees and per-series seasonal models."""
