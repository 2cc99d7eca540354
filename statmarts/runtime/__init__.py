"""What every job needs from its cluster: a session, shared files and scratch space."""
