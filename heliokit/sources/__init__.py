"""Readers and writers: raw tables, CSV hand-off files, stage tables, state."""
