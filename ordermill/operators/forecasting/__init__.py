"""Forecasting models for many series at once, with per-series model selection by test error."""
