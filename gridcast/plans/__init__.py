"""Composite dataflows: the market table, features, serving, model,
backtest and projection. Each takes DataFrames and returns DataFrames."""
