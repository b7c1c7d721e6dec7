"""DataFrame -> DataFrame operators of the trip workload."""
