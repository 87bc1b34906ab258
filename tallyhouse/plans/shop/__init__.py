"""Plans for the typed shop tables."""
