"""Bronze, silver and gold jobs that transform landed files into the published fraud summary."""
