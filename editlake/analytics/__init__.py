"""Batch reports on the Kafka topic and the stored Bronze and Silver tables."""
