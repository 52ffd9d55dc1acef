"""Sinks: labelled outputs, one-pass side outputs and upserts into external key-value hashes."""
