"""Structured Streaming jobs: admission, booking, crew loading, seat search
and running counters, each restartable from its checkpoint."""
