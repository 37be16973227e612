"""Statistical and machine learning models of execution cost, all fitted on the cluster."""
