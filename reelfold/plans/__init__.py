"""End-to-end jobs that connect operators to sources, sinks and quality gates."""
