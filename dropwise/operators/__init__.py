"""Composable DataFrame operators of the delivery optimisation."""
