"""Readers for observation history and streams, dimension files, enveloped
JSON folders and the poller's dump files."""
