"""Readers, schemas and feed loaders for the delivery inputs."""

from dropwise.sources.tables import Inputs, read_table

__all__ = ["Inputs", "read_table"]
