"""Batch writers: files in any format and catalog tables with partition control."""
