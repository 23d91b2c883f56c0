"""CSV exports of the pair list, the wide panel, trade snapshots and legacy
per-pair candle files.  Each writer returns what it wrote, read back."""

__all__ = []
