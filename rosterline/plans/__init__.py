"""Jobs that build and maintain the stored tables."""
