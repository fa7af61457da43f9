"""Writers of word counts, and tables published as atomic versions or changelogs."""
