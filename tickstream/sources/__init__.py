"""Readers: stored tables, Kafka-style feeds and captured vendor payloads."""
