"""Query plans of the two domains: telecom rating and reports, and the online shop."""
