"""Readers and writers: tables with declared schemas, raw payloads, catalogs."""
