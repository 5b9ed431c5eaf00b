"""Batch and streaming readers for the catalog, the administrative reference tables and the uploads."""
