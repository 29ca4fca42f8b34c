"""Live utilization, alerts and daily profitability for ride-hailing fleets, on Spark."""

__version__ = "0.2.0"
