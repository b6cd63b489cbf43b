"""Readers and writers: tables, topics (Kafka or files), CSV archives and document stores."""
