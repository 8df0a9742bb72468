"""Query plans: the receipt model, business questions, audits, repairs and jobs."""
