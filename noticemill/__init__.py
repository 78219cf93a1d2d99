"""Spark jobs that identify members of withdrawn health plans, generate mailing files and track the letters."""

from noticemill.settings import FirstStage, Settings, Snapshot, Warehouse
from noticemill.sources.tables import Sources

__all__ = ["FirstStage", "Settings", "Snapshot", "Sources", "Warehouse"]
