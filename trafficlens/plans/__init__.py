"""Complete jobs.  Each public job takes ``(spark, folder)``, reads the input
tables it needs from ``folder`` and returns its result DataFrame."""
