"""Reading feeds and writing Parquet folders."""

from feedwright.sources.feeds import (Feeds, load_feeds, read_delimited, read_feed,
                                      read_parquet, read_table)
from feedwright.sources.sinks import path_exists, write_parquet_new

__all__ = ["Feeds", "load_feeds", "read_delimited", "read_feed", "read_parquet", "read_table",
           "path_exists", "write_parquet_new"]
