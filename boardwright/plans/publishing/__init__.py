"""Jobs that sync reports between the repository and the registry."""
