"""Readers and writers: stored tables, landed change files, settlement CSV
files, broker topics and the labelled settlement feed."""
