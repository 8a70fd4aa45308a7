"""DataFrame-to-DataFrame transformations with no path handling or writes.

All are lazy, except for a few that count a small table to decide whether to broadcast it.
"""
