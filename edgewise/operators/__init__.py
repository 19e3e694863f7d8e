"""Graph algorithms implemented as DataFrame transformations."""
