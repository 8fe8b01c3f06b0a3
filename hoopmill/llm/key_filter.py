"""Re-export the Bloom filter used by stored tables, for filtering out texts before a shuffle."""

from hoopmill.sources.key_filter import DEFAULT_MAX_BYTES, MAX_BYTES_SETTING, KeyFilter

__all__ = ["DEFAULT_MAX_BYTES", "MAX_BYTES_SETTING", "KeyFilter"]
