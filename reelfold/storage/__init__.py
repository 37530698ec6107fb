"""Job storage: shared scratch space, commit journals and incrementally merged tables."""
