"""Readers and writers: tables, messages, offset-addressed source, Kafka, JDBC and sinks."""
