"""Structured Streaming versions of the continuous jobs.

Every job keeps its progress in a checkpoint under the shared folder, and every sink
write is keyed by micro-batch id, so a restart replays at most the unfinished batch and
overwrites exactly what that batch had written.
"""

# Queries this package provides, by module.
QUERIES = {
    "sensors": ["stream_window_mean"],
    "feed": ["stream_flight_feed"],
}
