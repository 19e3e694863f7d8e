"""Models fitted on the follow graph."""
