"""Catalogue an archive's digital packages with Spark."""

from fondsmith.session import build_session
from fondsmith.settings import Settings

__all__ = ["Settings", "build_session"]
