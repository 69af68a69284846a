"""A PySpark lakehouse for the order, page view and inventory events of an online shop."""

from cartlake.feeds import FEEDS, INVENTORY, ORDERS, SESSIONS, Feed
from cartlake.session import build_session
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.tables import Table
from cartlake.sources.topics import FolderTopic, KafkaTopic

__all__ = [
    "FEEDS",
    "INVENTORY",
    "ORDERS",
    "SESSIONS",
    "Extract",
    "Feed",
    "FolderTopic",
    "KafkaTopic",
    "Lake",
    "Table",
    "build_session",
]
