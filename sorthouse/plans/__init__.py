"""Named queries. Each takes a session and the folder that holds the standard tables."""
