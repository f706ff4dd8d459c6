"""DataFrame -> DataFrame operators over the meter tables."""
