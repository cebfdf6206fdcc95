"""Readers and writers: stored tables, landed feeds and lookups, XBRL documents, statement files, artifacts."""
