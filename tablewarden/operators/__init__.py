"""DataFrame transformations shared by plans, audits and jobs."""
