"""Writers for result tables and external stores, with their payload tables.

Each external sink has two parts: a pure DataFrame function that builds the
exact payload (testable anywhere), and a writer that ships it from the
executors.  Clients are created by a caller-supplied factory inside each
partition, so hosts and credentials never pass through this library.
"""

from eventlens.sinks.kv import hash_entries, write_hash
from eventlens.sinks.relational import user_rows, write_jdbc
from eventlens.sinks.search import search_documents, write_documents
from eventlens.sinks.tables import write_table
from eventlens.sinks.topic import topic_messages, write_topic

__all__ = [
    "hash_entries",
    "search_documents",
    "topic_messages",
    "user_rows",
    "write_documents",
    "write_hash",
    "write_jdbc",
    "write_table",
    "write_topic",
]
