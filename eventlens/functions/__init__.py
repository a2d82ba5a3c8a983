"""Column expressions shared by the jobs; all run JVM-side with code generation."""

from eventlens.functions.bitmap import bitmap_slot
from eventlens.functions.epoch import day_of_epoch_seconds, floor_div, floor_to
from eventlens.functions.parsing import parse_log_time, split_dropping_trailing, strict_int, strict_long

__all__ = [
    "bitmap_slot",
    "day_of_epoch_seconds",
    "floor_div",
    "floor_to",
    "parse_log_time",
    "split_dropping_trailing",
    "strict_int",
    "strict_long",
]
