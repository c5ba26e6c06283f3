"""Reconciliation runs: count rows, record the results and advance the checkpoints."""
