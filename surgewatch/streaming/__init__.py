"""Structured Streaming: the stateful window count, its metrics sink, and a
replay source that presents a topic archive or landed files as a stream."""
