"""The cluster as the jobs see it: the session, shared folders, input sizes and parallel actions."""
