"""Plans for the query log, ``query_log``."""
