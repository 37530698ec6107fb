"""Models fitted on Spark: rating offsets, recommendations, nominations, segments, calibration."""
