"""DataFrame transforms that define the logic of every change without modifying stored tables."""
