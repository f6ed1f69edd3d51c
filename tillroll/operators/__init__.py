"""Core analytics, implemented as DataFrame transformations that are independent of input paths."""
