"""Structured Streaming jobs. Every query has a stable name and checkpoint
folder, so a restart continues from its stored offsets and window state."""
