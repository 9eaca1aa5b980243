"""Data sources and sinks: the topic, stored tables and the cluster's shared scratch directory."""
