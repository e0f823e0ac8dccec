"""Models trained on orders and their change log. Model jobs take the same arguments as batch jobs."""
