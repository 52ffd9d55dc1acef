"""Structured Streaming forms of the jobs: sources, stateful processors and exactly-once sinks."""
