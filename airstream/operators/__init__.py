"""DataFrame -> DataFrame building blocks shared by the reports and jobs."""
