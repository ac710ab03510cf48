"""Scans of landed logs (batch, streaming, Kafka) with declared schemas."""
