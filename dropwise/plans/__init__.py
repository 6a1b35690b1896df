"""Wiring of operators into the delivery flow, runnable jobs and the restartable run."""
