"""Whole jobs: checked, batch-wise and restartable loads, resets and reports."""
