"""Readers for topics (Parquet dumps or Kafka), the schema registry and database tables."""
