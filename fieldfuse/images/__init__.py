"""Operators on image tables, whose rows hold `height`, `width` and row-major RGB `pixels`."""
