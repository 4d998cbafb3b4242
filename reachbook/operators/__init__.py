"""DataFrame transformations: reports and the operators shared by all jobs."""
