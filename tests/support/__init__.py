"""Shared test helpers for building synthetic data and comparing results."""
