"""Query plans: the order model, reports, publishing and the batch job."""
