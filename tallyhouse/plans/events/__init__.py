"""Plans for the event feed, ``event_feed``."""
