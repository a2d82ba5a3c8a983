"""Readers for the raw feeds: fixed-schema tables, text files and message topics."""

from eventlens.sources.feeds import FEED_SCHEMAS, feed_path, read_feed, stream_feed
from eventlens.sources.text import read_lines, stream_lines

__all__ = ["FEED_SCHEMAS", "feed_path", "read_feed", "stream_feed", "read_lines", "stream_lines"]
