"""Jobs that summarise saved networks and round-trip them through the model store."""
