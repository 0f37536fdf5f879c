"""Models that infer missing labels, regions and true clients."""
