"""Readers and writers: text, JSON, SequenceFiles, file listings and sinks."""
