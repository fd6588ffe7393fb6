"""DataFrame -> DataFrame building blocks used by the jobs in :mod:`keyflow.plans`."""
