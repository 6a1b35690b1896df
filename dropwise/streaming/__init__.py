"""Restartable Structured Streaming jobs over the shipment feed."""
