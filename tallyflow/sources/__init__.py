"""Readers of topic records, stored tables and the outbox."""
