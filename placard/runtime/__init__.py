"""What every job needs from the cluster: a session, and shared storage for working files."""
