"""Inputs and stores: the log-line, log-file, geography and segment tables,
raw log folders, and keyed Parquet stores for the derived tables."""

from trafficlens.sources.tables import read_table
from trafficlens.sources.log_lines import log_file_lines, read_log_folder

__all__ = ["log_file_lines", "read_log_folder", "read_table"]
