"""Surrogate models. Training sets and fitted models are DataFrames, so one job fits many models."""
