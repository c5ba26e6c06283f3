"""Jobs that diagnose when and why separately stored tables differ from their replicas."""
