"""Plans over the text corpus, ``documents``."""
