"""Ride stream jobs: decode, window, sessionize and upsert into keyed sinks."""
