"""Silver and gold jobs, reports, and the end-to-end refresh."""
