"""Catalog linking, photo coverage and live leaderboards for heritage photo contests, built on PySpark."""

from heritally.schemas import Language, Level

__all__ = ["Language", "Level"]
