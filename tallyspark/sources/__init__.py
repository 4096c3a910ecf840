"""Readers for the interaction log (Kafka or landed files) and the stored tables."""
