"""DataFrame-to-DataFrame building blocks of the jobs, chainable with ``DataFrame.transform``."""
