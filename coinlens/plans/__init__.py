"""Composite views built from the jobs in :mod:`coinlens.operators`."""
