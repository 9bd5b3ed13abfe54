"""Overdraft default, exposure and credit conversion analytics on PySpark."""

from headroom.config import Policy, Settings, load_settings
from headroom.session import build_session
from headroom.sources.catalog import Sources

__all__ = ["Policy", "Settings", "Sources", "build_session", "load_settings"]
