"""DataFrame transformations. Publishing results is left to the jobs in `feedweir.plans`."""
