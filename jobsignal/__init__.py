"""jobsignal: skill-demand analytics for job-posting feeds on Apache Spark."""
