"""Preparation of training text for language models: filters, scans, joins and encoders over documents and web pages."""
