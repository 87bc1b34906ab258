"""Plans for the person table, ``person_data``."""
