"""DataFrame operators shared by the load, streaming, reporting and forecasting jobs."""
