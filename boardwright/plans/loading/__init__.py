"""Jobs that load deliveries, merge corrections and build the data marts for dashboards."""
