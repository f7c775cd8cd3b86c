"""DataFrame-to-DataFrame operators shared by the warehouse models and the audit jobs."""
