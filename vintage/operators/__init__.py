"""DataFrame -> DataFrame operators.  Each is a lazy plan of built-in Spark
expressions; none collects data to the driver."""
