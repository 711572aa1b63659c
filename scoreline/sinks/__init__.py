"""Writers: text files, per-window file sets and checked table appends."""

from scoreline.sinks.files import window_folder, write_lines, write_windowed_lines
from scoreline.sinks.tables import append_checked, ensure_table

__all__ = ["append_checked", "ensure_table", "window_folder", "write_lines", "write_windowed_lines"]
