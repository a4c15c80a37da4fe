"""Spark jobs for parametric sweeps of solar-cell simulations: ingest, clean, search, model and explain."""

__version__ = "0.1.0"
