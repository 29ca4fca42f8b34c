"""Models fitted on the fleet's history: loss risk, demand and fuel cost."""
