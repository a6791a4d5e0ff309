"""Models trained on historical data, for buckets with too few samples for reliable statistics."""
