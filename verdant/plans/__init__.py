"""Named jobs: each reads the tables it needs and composes operators into one plan."""
