"""Stream forms of the jobs and the helpers that run them to the end of their input."""
