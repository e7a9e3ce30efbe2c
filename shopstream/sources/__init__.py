"""Readers and writers: topics, the change log, partitioned tables, collections."""
